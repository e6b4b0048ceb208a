"""Convert DESCRIBE output into searchable items: one per commented table and one per column.

There are two parsing modes. The default lenient mode is compatible with existing stores and has two
known bugs: partition rows are treated as columns, and any row whose name contains "Comment" may
supply the table comment. ``strict=True`` parses the output by section and avoids both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    substring,
    when,
)

from tablescout.functions.text import WHITE_SPACE_AND_SEPARATORS, empty_to_null, strip
from tablescout.operators import crawls
from tablescout.operators.joins import null_safe_join, union_all
from tablescout.schemas import CRAWL_KEY, ITEM_FIELDS, SNAPSHOT_KEY

# Description templates for a table (namespace, table, comment) and for a column without a comment (name, type).
TABLE_DESCRIPTION_TEMPLATE = "%s.%s: %s"
FALLBACK_DESCRIPTION_TEMPLATE = "%s sütunu, tipi: %s"

HARVESTED_COLUMNS = ("crawl_date", "row_seq", *ITEM_FIELDS)


def _is_column_name(stripped_name: Column) -> Column:
    return ~substring(stripped_name, 1, 1).isin("", "#")


def is_column_row() -> Column:
    """Return true for raw rows that produce a column item in lenient mode."""
    return crawls.is_plain_describe() & _is_column_name(
        strip("col_name", WHITE_SPACE_AND_SEPARATORS)
    )


def is_comment_row() -> Column:
    """Return true for raw rows that may hold the table comment in lenient mode. The last match is used."""
    return crawls.is_extended_describe() & col("col_name").contains("Comment")


def comment_value() -> Column:
    """Return the table comment from a comment row. The field that holds it varies by catalog."""
    return coalesce(empty_to_null("data_type"), empty_to_null("comment"))


def clean_columns(
    crawl_rows: DataFrame, strict: bool = False, keep_copies: bool = False
) -> DataFrame:
    """Return the trimmed column rows of plain DESCRIBE output, deduplicated unless ``keep_copies`` is set."""
    if strict:
        return crawls.extract_declared_columns(crawl_rows, keep_copies).filter(
            _is_column_name(col("col_name"))
        )
    return crawls.strip_cells(
        crawl_rows.filter(is_column_row()), WHITE_SPACE_AND_SEPARATORS, keep_copies
    )


def extract_table_comments(crawl_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Return the ``table_comment`` of each table snapshot that has a non-empty one."""
    if strict:
        candidates = crawl_rows.filter(
            crawls.is_extended_describe()
            & col("col_name").isin("Comment", crawls.DETAILS_HEADER)
        )
        comment = crawls.get_detail_value("Comment", comment_value())
    else:
        candidates = crawl_rows.filter(is_comment_row())
        comment = max_by(comment_value(), "row_seq")
    return (
        candidates.groupBy(*SNAPSHOT_KEY)
        .agg(comment.alias("table_comment"))
        .dropna(subset="table_comment")
    )


def table_items(comments: DataFrame) -> DataFrame:
    """Build one item per row of ``extract_table_comments``, with ``row_seq`` 0 so it sorts before the columns."""
    fields = {
        "row_seq": lit(0),
        "obj_type": lit("table"),
        "column_name": lit(None).cast("string"),
        "data_type": lit(None).cast("string"),
        "description": format_string(
            TABLE_DESCRIPTION_TEMPLATE, "namespace", "table_name", "table_comment"
        ),
        "source_ref": lit(crawls.DESCRIBE_EXTENDED),
    }
    return comments.withColumns(fields).select(*HARVESTED_COLUMNS)


def column_items(
    columns: DataFrame, fallback_template: str = FALLBACK_DESCRIPTION_TEMPLATE
) -> DataFrame:
    """Build one item per row of ``clean_columns``, described by its comment or else by ``fallback_template``."""
    fields = {
        "obj_type": lit("column"),
        "column_name": col("col_name"),
        "description": coalesce(
            empty_to_null("comment"),
            format_string(fallback_template, "col_name", "data_type"),
        ),
        "source_ref": lit(crawls.DESCRIBE),
    }
    return columns.withColumns(fields).select(*HARVESTED_COLUMNS)


def union_items(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Union table and column items, keeping duplicates."""
    return union_all(tables, columns)


def harvest_items(
    crawl_rows: DataFrame,
    strict: bool = False,
    skipped: DataFrame | None = None,
    keep_copies: bool = False,
) -> DataFrame:
    """Extract the items of all crawls in ``crawl_rows``, excluding tables for which either command failed.

    Pass an already materialized ``crawls.skipped_tables(crawl_rows)`` as ``skipped`` to save a scan. Jobs that
    aggregate the items can set ``keep_copies`` to save a shuffle; duplicate column rows then yield duplicate items.
    """
    if skipped is None:
        statuses = crawl_rows.groupBy(*SNAPSHOT_KEY).agg(
            crawls.table_crawl_status().alias("status")
        )
        skipped = statuses.filter(col("status") != "ready")
    columns = clean_columns(crawl_rows, strict, keep_copies)
    items = union_items(
        table_items(extract_table_comments(crawl_rows, strict)), column_items(columns)
    )
    return null_safe_join(
        items, skipped.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti"
    )


def summarize_crawls(crawl_rows: DataFrame) -> DataFrame:
    """Count the tables found, tables failed and items produced in lenient mode for each crawl."""
    row_flags = crawl_rows.select(
        *SNAPSHOT_KEY,
        "command",
        "row_seq",
        "error",
        is_column_row().alias("is_column"),
        (is_column_row() & (strip("comment", WHITE_SPACE_AND_SEPARATORS) == "")).alias(
            "is_fallback"
        ),
        when(is_comment_row(), comment_value().isNotNull()).alias("has_comment"),
    ).distinct()
    table_stats = row_flags.groupBy(*SNAPSHOT_KEY).agg(
        (crawls.table_crawl_status() == "ready").alias("ready"),
        max_by(
            "has_comment", when(col("has_comment").isNotNull(), col("row_seq"))
        ).alias("has_comment"),
        count_if("is_column").alias("n_columns"),
        count_if("is_fallback").alias("n_fallbacks"),
    )
    is_ready = col("ready")
    totals = table_stats.groupBy(*CRAWL_KEY).agg(
        count("*").alias("tables_found"),
        count_if(~is_ready).alias("tables_failed"),
        count_if(is_ready & col("has_comment")).alias("table_items"),
        F.sum(when(is_ready, col("n_columns")).otherwise(0)).alias("column_items"),
        F.sum(when(is_ready, col("n_fallbacks")).otherwise(0)).alias("fallback_items"),
    )
    return totals.withColumn("total_items", col("table_items") + col("column_items"))
