"""Validate constraints that Parquet tables cannot enforce: types, primary keys and foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    size,
    when,
)

from tablescout.functions.vectors import is_finite
from tablescout.operators.joins import (
    null_safe_join,
    prefilter_by_keys,
    union_all,
    filter_new_rows,
)


def is_accepted() -> Column:
    """Return a predicate matching rows that passed validation."""
    return col("reject_reason").isNull()


def null_reject_reason(*required: str) -> Column:
    """Return 'null_<column>' for the first required column that is null, or null if all are set."""
    return coalesce(*(when(col(name).isNull(), f"null_{name}") for name in required))


def vector_reject_reason(dims: int) -> Column:
    """Return the first vector store constraint a (text_id, model, dims, embedding) row violates, or null if valid."""
    return coalesce(
        null_reject_reason("text_id", "model", "dims", "embedding"),
        when(size("embedding") != dims, "wrong_length"),
        when(col("dims") != dims, "wrong_dims"),
        when(~is_finite("embedding"), "not_finite"),
    )


def validate_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """Add a ``reject_reason`` column using row-level checks only."""
    return vectors.withColumn("reject_reason", vector_reject_reason(dims))


def find_orphan_vectors(vectors: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the vectors whose non-null ``text_id`` has no match in ``texts``."""
    return filter_new_rows(vectors.dropna(subset="text_id"), texts, "text_id").select(
        *vectors.columns
    )


def validate_results(results: DataFrame, texts: DataFrame, dims: int) -> DataFrame:
    """Apply the ``validate_vectors`` checks, and reject otherwise valid vectors with no matching text as 'orphan'."""
    text_ids = prefilter_by_keys(
        texts.select("text_id", lit(True).alias("_has_text")), results, ["text_id"]
    )
    reason = coalesce(
        vector_reject_reason(dims), when(col("_has_text").isNull(), "orphan")
    )
    return (
        null_safe_join(results, text_ids, ["text_id"])
        .withColumn("reject_reason", reason)
        .drop("_has_text")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return null or duplicate keys, with ``n_rows`` and any additional aggregates."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("n_rows"), *aggregates)
    return key_counts.filter(
        greatest(col("n_rows") > 1, *(col(key).isNull() for key in keys))
    )


def find_duplicate_vector_keys(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the IDs that would violate the vector table's primary key if ``staged`` were appended as is."""
    combined = union_all(
        stored.select("text_id", "model", lit(True).alias("is_stored")),
        staged.select("text_id", "model", lit(False).alias("is_stored")),
    )
    aggregates = (
        count_if("is_stored").alias("n_stored"),
        count_if(~col("is_stored")).alias("n_staged"),
        count_distinct("model").alias("n_models"),
    )
    return find_duplicate_keys(combined, ["text_id"], *aggregates).drop("n_rows")


def find_key_violations(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Report null keys, duplicate keys and orphaned foreign keys, one row per offending value.

    Each table's first column is its primary key. Foreign keys are (table, column, referenced table) tuples.
    """

    def build_report(
        counts: DataFrame, table: str, column: str, problem: Column
    ) -> DataFrame:
        return counts.select(
            lit(table).alias("table_name"),
            problem.alias("problem"),
            lit(column).alias("column_name"),
            col(column).alias("key_value"),
            "n_rows",
        )

    reports = []
    for name, df in tables.items():
        key = df.columns[0]
        problem = when(col(key).isNull(), "null_key").otherwise("repeated_key")
        reports.append(build_report(find_duplicate_keys(df, [key]), name, key, problem))
    for name, column, parent in foreign_keys:
        fk_counts = (
            tables[name]
            .dropna(subset=column)
            .groupBy(column)
            .agg(count("*").alias("n_rows"))
        )
        parent_keys = tables[parent].select(
            col(tables[parent].columns[0]).alias(column)
        )
        reports.append(
            build_report(
                fk_counts.join(parent_keys, column, "left_anti"),
                name,
                column,
                lit("orphan"),
            )
        )
    return union_all(*reports)
