"""The search store: a texts table and a vectors table with at most one vector per text."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, format_string, lit, when

from tablescout import schemas
from tablescout.operators.constraints import null_reject_reason, vector_reject_reason
from tablescout.operators.joins import prefilter_by_keys, union_all
from tablescout.schemas import BIGINT, INT, ITEM_TYPES, record
from tablescout.sources.table_set import Table, TableSet, Transaction

_ID_RANGE_PARTITION_EXPR = "text_id div 1000000"

# payload_id and item_seq record the lineage of ingested texts; they are null for all other texts.
TEXTS = Table(
    "texts",
    record(text_id=BIGINT, **ITEM_TYPES, payload_id=BIGINT, item_seq=INT),
    ("text_id",),
    _ID_RANGE_PARTITION_EXPR,
)
VECTORS = Table("vectors", schemas.TEXT_VECTORS, ("text_id",), _ID_RANGE_PARTITION_EXPR)


class ConstraintError(ValueError):
    """Raised when an operation violates a store constraint. Nothing is committed."""


@dataclass(frozen=True)
class Contents:
    """A searchable snapshot of the store: texts, their vectors and the vector dimension."""

    texts: DataFrame
    vectors: DataFrame
    dims: int

    def joined(self, how: str = "inner") -> DataFrame:
        """Join texts to their vectors; ``how="left"`` keeps texts without a vector."""
        # Force a sort-merge join: both sides have a row per text but compress well,
        # so size estimates could wrongly trigger a broadcast.
        return self.texts.join(self.vectors.hint("merge"), "text_id", how)

    def of_model(self, model: str) -> "Contents":
        """Return a copy with the same texts and the vectors filtered to ``model``."""
        return replace(self, vectors=self.vectors.filter(col("model") == model))

    def searchable_by(self, model: str) -> "Contents":
        """Like ``of_model``, but raise if all vectors are from other models, since no search would return results."""
        filtered = self.of_model(model)
        if filtered.vectors.isEmpty() and (
            other_model_row := self.vectors.select("model").first()
        ):
            raise ConstraintError(
                f"The store holds vectors of {other_model_row.model}, but none of {model}"
            )
        return filtered


class SearchStore:
    """The search store under ``path``, created on first commit.

    Every transaction is validated before commit: ids are unique and never reused, each text has an
    ``obj_type``, and each vector has a matching text, a model and exactly ``dims`` finite elements.
    """

    def __init__(self, spark: SparkSession, path: str, dims: int | None = None):
        self.tables = TableSet(spark, path)
        self.dims = self.tables.properties.get("dims", dims)
        if self.dims is None:
            raise FileNotFoundError(f"There is no store at {path}")
        if dims not in (None, self.dims):
            raise ConstraintError(
                f"The store at {path} holds vectors of {self.dims} elements, not {dims}"
            )

    @property
    def exists(self) -> bool:
        """Whether the store has at least one committed version."""
        return self.tables.version > 0

    @property
    def last_id(self) -> int:
        """The highest id ever stored, including deleted ids; 0 for a new store."""
        return self.tables.properties.get("last_id", 0)

    def contents(self) -> Contents:
        """Return a snapshot of the current texts and vectors. Later commits do not affect these DataFrames."""
        return Contents(self.tables.read(TEXTS), self.tables.read(VECTORS), self.dims)

    @contextmanager
    def appending(self, texts: DataFrame, vectors: DataFrame) -> Iterator[Transaction]:
        """Append new texts and their vectors, yielding the transaction so the caller can add other writes."""
        with self.tables.transaction() as txn:
            txn.append(TEXTS, _add_missing_lineage_columns(texts))
            txn.append(VECTORS, vectors)
            yield txn
            self._check(txn, may_change_stored=False)

    @contextmanager
    def appending_items(self, items: DataFrame) -> Iterator[Transaction]:
        """Like ``appending``, for valid items that include their vectors and have ids continuing from ``last_id``.

        The ids are unique and new by construction, so validation needs no shuffle.
        """
        with self.tables.transaction() as txn:
            txn.append(TEXTS, _add_missing_lineage_columns(items), in_place=True)
            txn.append(VECTORS, items, in_place=True)
            yield txn
            self._conclude(
                txn,
                txn.written(VECTORS).withColumn(
                    "fault", vector_reject_reason(self.dims)
                ),
                "fault",
            )

    @contextmanager
    def upserting(
        self, vectors: DataFrame, texts: DataFrame | None = None
    ) -> Iterator[Transaction]:
        """Upsert vectors and texts, yielding the transaction so the caller can add other writes."""
        with self.tables.transaction() as txn:
            txn.upsert(VECTORS, vectors)
            if texts is not None:
                txn.upsert(TEXTS, _add_missing_lineage_columns(texts))
            yield txn
            self._check(txn, may_change_stored=True)

    def append(self, texts: DataFrame, vectors: DataFrame) -> None:
        """Append new texts and their vectors."""
        with self.appending(texts, vectors):
            pass

    def upsert(self, vectors: DataFrame, texts: DataFrame | None = None) -> None:
        """Upsert vectors and texts by ``text_id``."""
        with self.upserting(vectors, texts):
            pass

    def cascade_delete(self, ids: DataFrame) -> None:
        """Delete the texts with these ``text_id``s along with their vectors."""
        if self.exists:
            with self.tables.transaction() as txn:
                txn.delete([TEXTS, VECTORS], ids)

    def create(self, texts: DataFrame, vectors: DataFrame) -> None:
        """Initialize the store with a copy of the texts and vectors, preserving their ids. No-op if it exists."""
        if not self.exists:
            self.append(texts, vectors)

    def adopt(self, texts_path: str, vectors_path: str) -> None:
        """Initialize the store from another store's Parquet export. No-op if it exists.

        The files are referenced in place and are never copied, revalidated or modified.
        """
        if self.exists:
            return
        with self.tables.transaction() as txn:
            txn.link(TEXTS, texts_path)
            txn.link(VECTORS, vectors_path)
            self._record(txn, txn.written(TEXTS).agg(F.max("text_id")).first()[0])

    def create_around(
        self, texts: DataFrame, vector_tables: TableSet, last_id: int
    ) -> None:
        """Initialize the store with a copy of ``texts`` and a link to the vectors in ``vector_tables``.

        The linked files must not be deleted. The vectors were validated when first committed, so only their ids are read.
        """
        with self.tables.transaction() as txn:
            txn.properties["last_id"] = last_id
            txn.append(TEXTS, _add_missing_lineage_columns(texts))
            for path in vector_tables.paths(VECTORS):
                txn.link(VECTORS, path)
            self._check(txn, may_change_stored=False, vectors_are_sound=True)

    def _check(
        self, txn: Transaction, may_change_stored: bool, vectors_are_sound: bool = False
    ) -> None:
        def tag_rows(df: DataFrame, kind: str, reject_reason: Column) -> DataFrame:
            return df.select(
                "text_id",
                lit(kind).alias("kind"),
                reject_reason.cast("string").alias("row_fault"),
            )

        tagged_df = union_all(
            tag_rows(
                txn.written(TEXTS), "text", null_reject_reason("text_id", "obj_type")
            ),
            tag_rows(
                txn.written(VECTORS),
                "vector",
                lit(None) if vectors_are_sound else vector_reject_reason(self.dims),
            ),
        )
        if may_change_stored:
            stored_ids_df = prefilter_by_keys(
                self.tables.read(TEXTS).select("text_id"), tagged_df, ["text_id"]
            )
            tagged_df = union_all(
                tagged_df, tag_rows(stored_ids_df, "stored", lit(None))
            )

        text_count, vector_count, stored_count = (
            count_if(col("kind") == kind) for kind in ("text", "vector", "stored")
        )
        was_allocated = col("text_id") <= lit(self.tables.properties.get("last_id"))
        key_violation = (
            when((text_count > 1) | (vector_count > 1), "repeated_text_id")
            .when(text_count + stored_count == 0, "orphan")
            .when(was_allocated & (stored_count == 0), "reused_text_id")
        )
        validation_df = tagged_df.groupBy("text_id", "row_fault").agg(
            key_violation.alias("key_fault")
        )
        self._conclude(txn, validation_df, "row_fault", "key_fault")

    def _conclude(
        self, txn: Transaction, validation_df: DataFrame, *violation_columns: str
    ) -> None:
        sample_violations = (
            F.min(
                when(
                    col(column).isNotNull(),
                    format_string("text_id %s: %s", "text_id", column),
                )
            )
            for column in violation_columns
        )
        violation, max_id = validation_df.agg(
            coalesce(*sample_violations), F.max("text_id")
        ).first()
        if violation:
            raise ConstraintError(violation)
        self._record(txn, max_id)

    def _record(self, txn: Transaction, max_id: int | None) -> None:
        txn.properties["dims"] = self.dims
        if max_id is not None:
            txn.properties["last_id"] = max(
                max_id, txn.properties.get("last_id", max_id)
            )


def _add_missing_lineage_columns(texts: DataFrame) -> DataFrame:
    missing_fields = (
        field for field in TEXTS.schema[-2:] if field.name not in texts.columns
    )
    return texts.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
