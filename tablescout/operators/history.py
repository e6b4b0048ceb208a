"""Schema drift detection and column version history across crawls.

A table is compared only across the crawls in which it has columns, so a failed crawl is not reported
as a column removal. Every window partition in this module holds at most one row per crawl date.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tablescout.operators.crawls import extract_declared_columns
from tablescout.operators.joins import null_safe_join, union_all
from tablescout.schemas import SNAPSHOT_KEY, TABLE_KEY

COLUMN_KEY = (*TABLE_KEY, "column_name")


def _crawl_date_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("crawl_date")


def get_column_snapshots(crawl_rows: DataFrame) -> DataFrame:
    """Return each column's type and comment per crawl, keeping the first row for duplicate names."""
    first_row = F.min(struct("row_seq", "data_type", "comment"))
    return (
        extract_declared_columns(crawl_rows)
        .groupBy(*SNAPSHOT_KEY, col("col_name").alias("column_name"))
        .agg(
            first_row["data_type"].alias("data_type"),
            first_row["comment"].alias("comment"),
        )
    )


def _with_adjacent_crawls(column_snapshots: DataFrame) -> DataFrame:
    """Add the table's previous and next crawl dates, and the column's current and ``previous`` state."""
    crawl_dates = column_snapshots.select(*SNAPSHOT_KEY).distinct()
    crawl_dates = crawl_dates.withColumns(
        {
            "previous_date": lag("crawl_date").over(_crawl_date_window(*TABLE_KEY)),
            "next_date": lead("crawl_date").over(_crawl_date_window(*TABLE_KEY)),
        }
    )
    state = struct("data_type", "comment")
    column_window = _crawl_date_window(*COLUMN_KEY)
    was_present = lag("crawl_date").over(column_window) == col("previous_date")
    return null_safe_join(
        column_snapshots, crawl_dates, SNAPSHOT_KEY, "inner"
    ).withColumns(
        {"state": state, "previous": when(was_present, lag(state).over(column_window))}
    )


def detect_schema_drift(column_snapshots: DataFrame) -> DataFrame:
    """Return column additions, removals, and type or comment changes since each table's previous crawl."""
    state = col("state")
    null_state = lit(None).cast("struct<data_type: string, comment: string>")

    def build_diff(from_date_col, to_date_col, old_state, new_state):
        dates = col(from_date_col).alias("previous_date"), col(to_date_col).alias(
            "crawl_date"
        )
        return struct(*dates, old_state.alias("old"), new_state.alias("new"))

    added_or_changed = when(
        col("previous_date").isNotNull() & ~state.eqNullSafe(col("previous")),
        build_diff("previous_date", "crawl_date", col("previous"), state),
    )
    removed = when(
        ~col("next_date").eqNullSafe(col("next_seen")),
        build_diff("crawl_date", "next_date", state, null_state),
    )
    diffs = (
        _with_adjacent_crawls(column_snapshots)
        .withColumn(
            "next_seen", lead("crawl_date").over(_crawl_date_window(*COLUMN_KEY))
        )
        .select(*COLUMN_KEY, inline(array(added_or_changed, removed)))
        .dropna(subset="crawl_date")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old.data_type") != col("new.data_type"), "type_changed")
        .otherwise("comment_changed")
    )
    return diffs.select(
        *TABLE_KEY,
        "crawl_date",
        "column_name",
        "previous_date",
        change_type.alias("change"),
        col("old.data_type").alias("old_type"),
        col("new.data_type").alias("new_type"),
        col("old.comment").alias("old_comment"),
        col("new.comment").alias("new_comment"),
    )


def build_column_versions(column_snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per column version; ``valid_to`` is null while it is current."""
    is_new_version = ~col("state").eqNullSafe(col("previous"))
    return (
        _with_adjacent_crawls(column_snapshots)
        .withColumn(
            "version",
            F.sum(is_new_version.cast("int"))
            .over(_crawl_date_window(*COLUMN_KEY))
            .cast("int"),
        )
        .groupBy(*COLUMN_KEY, "version", "data_type", "comment")
        .agg(
            F.min("crawl_date").alias("valid_from"),
            max_by("next_date", "crawl_date").alias("valid_to"),
        )
    )


def merge_versions(
    versions: DataFrame, merged_snapshot_keys: DataFrame, new_snapshots: DataFrame
) -> DataFrame:
    """Return the versions that are new or changed after merging ``new_snapshots`` into the stored history.

    New crawls may predate those already merged. Stored versions are expanded back into column snapshots,
    but only for the dates required: those on which the table changed, and the crawl right after a new one.
    """
    new_snapshot_keys = new_snapshots.select(*SNAPSHOT_KEY).distinct()
    affected_versions = null_safe_join(
        versions, new_snapshot_keys, TABLE_KEY, "left_semi"
    )
    change_dates = affected_versions.withColumn(
        "crawl_date", explode(array("valid_from", "valid_to"))
    )
    crawl_dates = union_all(
        new_snapshot_keys.withColumn("is_new", lit(True)),
        merged_snapshot_keys,
        fill_missing=True,
    )
    follows_new_crawl = col("is_new").isNull() & lag("is_new").over(
        _crawl_date_window(*TABLE_KEY)
    )
    following_dates = crawl_dates.withColumn("resumes", follows_new_crawl).filter(
        "resumes"
    )
    required_dates = union_all(
        change_dates.select(*SNAPSHOT_KEY), following_dates.select(*SNAPSHOT_KEY)
    ).distinct()

    date = col("crawl_date")
    is_valid_on_date = (date >= col("valid_from")) & (
        col("valid_to").isNull() | (date < col("valid_to"))
    )
    old_snapshots = (
        affected_versions.join(required_dates, list(TABLE_KEY))
        .filter(is_valid_on_date)
        .select(*new_snapshots.columns)
    )
    return null_safe_join(
        build_column_versions(union_all(old_snapshots, new_snapshots)),
        affected_versions,
        versions.columns,
        "left_anti",
    )
