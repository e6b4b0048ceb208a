"""Column documentation quality reports. Every operator takes the output of ``crawls.extract_declared_columns``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    struct,
    when,
)

from tablescout.functions.text import ascii_lower
from tablescout.operators.joins import null_safe_join, most_frequent
from tablescout.schemas import NAMESPACE_KEY, TABLE_KEY

_COLUMN_DECLARATION_KEY = ("col_name", "data_type")


def documentation_coverage(columns: DataFrame) -> DataFrame:
    """Compute the fraction of commented columns per namespace, per catalog and overall."""
    table_counts = columns.groupBy(*TABLE_KEY).agg(
        count("*").alias("n_columns"),
        count_if(col("comment") != "").alias("n_commented"),
    )
    level = when(grouping("catalog") == 1, "all").when(
        grouping("namespace") == 1, "catalog"
    )
    totals = table_counts.rollup(*NAMESPACE_KEY).agg(
        level.otherwise("namespace").alias("level"),
        count("*").alias("n_tables"),
        count_if(col("n_commented") == 0).alias("n_bare_tables"),
        F.sum("n_columns").alias("n_columns"),
        F.sum("n_commented").alias("n_commented"),
    )
    coverage = (col("n_commented") / col("n_columns")).alias("coverage")
    return totals.select(
        "level",
        *NAMESPACE_KEY,
        "n_tables",
        "n_bare_tables",
        "n_columns",
        "n_commented",
        coverage,
    )


def column_type_conflicts(columns: DataFrame) -> DataFrame:
    """Find column names declared with multiple data types, with each type's share and the most common type."""
    type_counts = (
        columns.filter(col("data_type") != "")
        .groupBy(ascii_lower("col_name").alias("column_name"), "data_type")
        .agg(
            count("*").alias("n_columns"),
            count_distinct(*NAMESPACE_KEY).alias("n_namespaces"),
        )
    )
    name_stats = type_counts.groupBy("column_name").agg(
        count("*").alias("n_types"),
        F.sum("n_columns").alias("n_total"),
        most_frequent("data_type", "n_columns").alias("usual_type"),
    )
    conflicts = null_safe_join(
        type_counts, name_stats.filter(col("n_types") > 1), ["column_name"], "inner"
    )
    return conflicts.withColumn("share", col("n_columns") / col("n_total")).drop(
        "n_types", "n_total"
    )


def suggest_missing_comments(columns: DataFrame) -> DataFrame:
    """For each uncommented column, suggest the most common comment among columns with the same name and type.

    Comments from the same namespace take precedence; ``scope`` records where the suggestion came from.
    """
    namespace_counts = (
        columns.filter(col("comment") != "")
        .groupBy(*NAMESPACE_KEY, *_COLUMN_DECLARATION_KEY, "comment")
        .agg(count("*").alias("support"))
    )
    global_counts = namespace_counts.groupBy(*_COLUMN_DECLARATION_KEY, "comment").agg(
        F.sum("support").alias("support")
    )
    missing = columns.filter(col("comment") == "")
    missing = _with_most_common_comment(
        missing,
        namespace_counts,
        (*NAMESPACE_KEY, *_COLUMN_DECLARATION_KEY),
        "namespace",
    )
    missing = _with_most_common_comment(
        missing, global_counts, _COLUMN_DECLARATION_KEY, "all"
    )
    best = coalesce("namespace_favourite", "all_favourite")
    return missing.select(
        *TABLE_KEY,
        "row_seq",
        col("col_name").alias("column_name"),
        best["scope"].alias("scope"),
        best["suggestion"].alias("suggestion"),
        coalesce(best["support"], lit(0)).alias("support"),
    )


def _with_most_common_comment(
    columns: DataFrame, counts: DataFrame, keys: Sequence[str], scope: str
) -> DataFrame:
    top_comment = struct(
        lit(scope).alias("scope"),
        most_frequent("comment", "support").alias("suggestion"),
        F.max("support").alias("support"),
    )
    return null_safe_join(
        columns,
        counts.groupBy(*keys).agg(top_comment.alias(f"{scope}_favourite")),
        keys,
    )
