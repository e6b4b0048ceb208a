"""Parse the raw ``DESCRIBE`` output of catalog crawls.

Columns, section headers and table details all arrive as (col_name, data_type, comment) rows and are
distinguished only by row order. Table-level values are aggregated and joined back rather than computed
in a window, so no table, namespace or catalog has to fit in one task.
"""

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from tablescout.functions.text import WHITE_SPACE, null_to_empty, strip
from tablescout.operators.joins import null_safe_join
from tablescout.schemas import CRAWL_KEY, SNAPSHOT_KEY
from tablescout.session import collect_bounded

DESCRIBE = "describe"
DESCRIBE_EXTENDED = "describe_extended"
DETAILS_HEADER = "# Detailed Table Information"
CELLS = ("col_name", "data_type", "comment")

MAX_CATALOGS_IN_FILTER = 200


def is_plain_describe() -> Column:
    """Return a predicate matching ``DESCRIBE`` output rows."""
    return col("command") == DESCRIBE


def is_extended_describe() -> Column:
    """Return a predicate matching ``DESCRIBE EXTENDED`` output rows."""
    return col("command") == DESCRIBE_EXTENDED


def get_latest_crawl_dates(df: DataFrame) -> DataFrame:
    """Return the latest ``crawl_date`` for each catalog."""
    return df.groupBy("catalog").agg(F.max("crawl_date").alias("crawl_date"))


def get_latest_crawl(df: DataFrame) -> DataFrame:
    """Return the rows from each catalog's latest crawl.

    With few catalogs, use a literal filter that can be pushed down to skip older crawls; otherwise use a semi join.
    """
    latest_dates = collect_bounded(get_latest_crawl_dates(df), MAX_CATALOGS_IN_FILTER)
    if latest_dates is None:
        return null_safe_join(df, get_latest_crawl_dates(df), CRAWL_KEY, "left_semi")
    catalogs_by_date = defaultdict(list)
    for crawl in latest_dates.to_pylist():
        catalogs_by_date[crawl["crawl_date"]].append(crawl["catalog"])
    filters = (
        (col("crawl_date") == date) & col("catalog").isin(names)
        for date, names in catalogs_by_date.items()
    )
    return df.filter(reduce(or_, filters, lit(False)))


def table_crawl_status() -> Column:
    """Aggregate a table snapshot to 'failed' on any error, 'incomplete' if a command is missing, or else 'ready'."""
    return (
        when(bool_or(col("error").isNotNull()), "failed")
        .when(bool_or(is_plain_describe()) & bool_or(is_extended_describe()), "ready")
        .otherwise("incomplete")
    )


def summarize_table_crawls(df: DataFrame) -> DataFrame:
    """Return one row per table snapshot with its ``status`` and lexicographically smallest ``error``."""
    outputs = df.select(*SNAPSHOT_KEY, "command", "error").distinct()
    return outputs.groupBy(*SNAPSHOT_KEY).agg(
        table_crawl_status().alias("status"), F.min("error").alias("error")
    )


def skipped_tables(df: DataFrame) -> DataFrame:
    """Return the failed or incomplete table snapshots that cannot be harvested, each with its ``cause``."""
    cause = coalesce("error", lit("output of a describe command is missing"))
    return (
        summarize_table_crawls(df)
        .filter(col("status") != "ready")
        .select(*SNAPSHOT_KEY, cause.alias("cause"))
    )


def strip_cells(
    df: DataFrame, characters: str = WHITE_SPACE, keep_copies: bool = False
) -> DataFrame:
    """Trim the ``CELLS`` columns, replacing nulls with empty strings, and deduplicate unless ``keep_copies`` is set."""
    stripped = df.select(
        *SNAPSHOT_KEY,
        "row_seq",
        *(strip(cell, characters).alias(cell) for cell in CELLS)
    )
    return stripped if keep_copies else stripped.distinct()


def extract_declared_columns(df: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Return trimmed column definitions: each table's ``DESCRIBE`` rows before a blank row or section header."""
    describe_df = df.filter(is_plain_describe())
    is_break = (null_to_empty("col_name") == "") | col("col_name").startswith("# ")
    breaks = (
        describe_df.filter(is_break)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min("row_seq").alias("break_seq"))
    )
    before_break = col("break_seq").isNull() | (col("row_seq") < col("break_seq"))
    return strip_cells(
        null_safe_join(describe_df, breaks, SNAPSHOT_KEY).filter(before_break),
        keep_copies=keep_copies,
    )


def details_header_seq() -> Column:
    """Aggregate ``DESCRIBE EXTENDED`` rows to the ``row_seq`` of the first details header, or null if absent."""
    return F.min(when(col("col_name") == DETAILS_HEADER, col("row_seq")))


def get_detail_value(name: str, value: Column) -> Column:
    """Aggregate ``DESCRIBE EXTENDED`` rows to ``value`` from the last row named ``name`` after the details header."""
    last_match = F.max(
        when(col("col_name") == name, struct("row_seq", value.alias("value")))
    )
    return when(last_match["row_seq"] > details_header_seq(), last_match["value"])
