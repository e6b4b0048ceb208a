"""Inventory reports on crawled tables: metadata, crawl status and columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    get,
    lit,
    max_by,
    regexp_extract_all,
    when,
)

from tablescout.functions.text import empty_to_null
from tablescout.operators import crawls
from tablescout.operators.items import extract_table_comments
from tablescout.operators.joins import null_safe_join, union_all
from tablescout.schemas import SNAPSHOT_KEY, TABLE_KEY

# Maps each output column to its row label in the DESCRIBE EXTENDED output.
DETAIL_LABELS = {
    "table_type": "Type",
    "provider": "Provider",
    "owner": "Owner",
    "location": "Location",
}
PROPERTIES_LABEL = "Table Properties"
PARTITION_HEADERS = ("# Partition Information", "# Partitioning")

# Matches the entry in "[key=value,key=value]" whose key is exactly format-version.
_FORMAT_VERSION_PATTERN = r"(?:\A\[|,)format-version=([^,]*?)(?=,|\]?\z)"


def extract_table_details(crawl: DataFrame) -> DataFrame:
    """Extract each table's type, format, owner, location and partitioning. Expects one crawl per catalog."""
    labels = (
        crawls.DETAILS_HEADER,
        PROPERTIES_LABEL,
        *DETAIL_LABELS.values(),
        *PARTITION_HEADERS,
    )
    value = col("data_type")
    format_versions = regexp_extract_all(
        crawls.get_detail_value(PROPERTIES_LABEL, value), lit(_FORMAT_VERSION_PATTERN)
    )
    tables = (
        crawl.filter(crawls.is_extended_describe() & col("col_name").isin(*labels))
        .groupBy(*TABLE_KEY)
        .agg(
            *(
                crawls.get_detail_value(label, value).alias(column)
                for column, label in DETAIL_LABELS.items()
            ),
            get(format_versions, 0).alias("format_version"),
            bool_or(col("col_name").isin(*PARTITION_HEADERS)).alias("is_partitioned"),
            crawls.details_header_seq().isNotNull().alias("has_details"),
        )
    )
    return tables.filter("has_details").drop("has_details")


def get_table_crawl_status(crawl_rows: DataFrame) -> DataFrame:
    """Return the status ('ok', 'failing' or 'dropped') and crawl history summary of every table ever crawled."""
    # A table has one snapshot per crawl, so the window size is bounded by the number of crawl dates.
    last_success_date = F.max(when(col("status") == "ready", col("crawl_date"))).over(
        Window.partitionBy(*TABLE_KEY)
    )
    is_after_last_success = col("last_good").isNull() | (
        col("crawl_date") > col("last_good")
    )
    tables = (
        crawls.summarize_table_crawls(crawl_rows)
        .withColumn("last_good", last_success_date)
        .groupBy(*TABLE_KEY)
        .agg(
            F.min("crawl_date").alias("first_seen"),
            F.max("crawl_date").alias("last_seen"),
            F.max("last_good").alias("last_good"),
            count_if(is_after_last_success).alias("failed_streak"),
            max_by("error", when(col("error").isNotNull(), col("crawl_date"))).alias(
                "last_error"
            ),
        )
    )
    status = (
        when(col("last_seen") < col("crawl_date"), "dropped")
        .when(col("failed_streak") > 0, "failing")
        .otherwise("ok")
    )
    return (
        null_safe_join(tables, crawls.get_latest_crawl_dates(crawl_rows), ["catalog"])
        .withColumn("status", status)
        .drop("crawl_date")
    )


def list_crawled_columns(crawl_rows: DataFrame) -> DataFrame:
    """Return each crawled column with its table comment, plus one ``failed`` row per unreadable table."""
    skipped = crawls.skipped_tables(crawl_rows)
    columns = null_safe_join(
        crawls.extract_declared_columns(crawl_rows), skipped, SNAPSHOT_KEY, "left_anti"
    )
    with_comments = null_safe_join(
        columns, extract_table_comments(crawl_rows, strict=True), SNAPSHOT_KEY
    )
    with_comments = with_comments.withColumns(
        {"comment": empty_to_null("comment"), "failed": lit(False)}
    )
    failed_tables = skipped.select(
        *SNAPSHOT_KEY, lit(1).alias("row_seq"), lit(True).alias("failed")
    )
    return union_all(with_comments, failed_tables, fill_missing=True)
