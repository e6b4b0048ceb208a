"""Shared operator helpers: tokenization, document keys, intermediate tables and joins back to the corpus."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from tablescout.operators.joins import null_safe_join
from tablescout.session import new_work_dir

KEY = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id bigint, text_hash bigint"
WORD = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_KEYS = 1_000_000

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words_of(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project ``docs`` to (doc_id, text_hash, text), replacing null texts with empty strings."""
    text = text_or_empty()
    return docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, record: Column) -> DataFrame:
    """Add each field of the struct ``record`` to ``rows`` as a top-level column."""
    struct_col = unique_column_name(rows, "record")
    rows = rows.withColumn(struct_col, record)
    return rows.withColumns(
        {
            field: col(struct_col)[field]
            for field in rows.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``annotations`` to ``docs`` and add the ``columns`` built from each match (a struct, null if unmatched)."""
    annotation_col = unique_column_name(docs, "note")
    hash_col = unique_column_name(docs, "text_hash")
    annotation = col(annotation_col)
    join_condition = [
        col("doc_id").eqNullSafe(annotation["doc_id"]),
        col(hash_col) == annotation["text_hash"],
    ]
    hashed_docs = docs.withColumn(hash_col, xxhash64(text_or_empty()))
    joined = hashed_docs.join(
        annotations.select(struct("*").alias(annotation_col)), join_condition, "left"
    )
    return joined.withColumns(dict(columns(annotation))).drop(annotation_col, hash_col)


def materialize(
    rows: DataFrame, name: str, scope: ExitStack | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to the shared work directory and read them back.

    The table survives executor loss and is deleted when the application ends, or earlier when ``scope``
    closes. The shuffle files that produced it are no longer needed and are cleaned up immediately.
    """
    spark = rows.sparkSession
    output_dir = new_work_dir(spark, name)
    previous_setting = spark.conf.get(_FREE_SHUFFLE_FILES)
    spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        rows.write.parquet(output_dir)
    finally:
        spark.conf.set(_FREE_SHUFFLE_FILES, previous_setting)
    path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.deleteOnExit(path)
    if scope is not None:
        scope.callback(file_system.delete, path, True)
    return spark.read.schema(rows.schema).parquet(output_dir)


def prefiltered_join(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join the large table ``rows`` to a materialized table ``wanted`` that matches few of its rows.

    If ``wanted`` is small enough, its key hashes are broadcast for a semi join so that only matching rows are shuffled.
    """
    if wanted.count() <= MAX_BROADCAST_KEYS:
        key_hashes = wanted.select(xxhash64(*keys).alias("wanted_hash"))
        rows = rows.join(
            broadcast(key_hashes), xxhash64(*keys) == col("wanted_hash"), "left_semi"
        )
    return null_safe_join(rows, wanted, keys, "inner")


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
