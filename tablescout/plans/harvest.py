"""Queries that transform catalog crawls into items, as individual steps and as end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession

from tablescout.jobs import harvest
from tablescout.jobs.ingest import HARVEST_ORDER
from tablescout.operators import crawls, items, numbering
from tablescout.plans.inputs import read_latest_crawl
from tablescout.schemas import SNAPSHOT_KEY
from tablescout.session import checkpoint, new_work_dir
from tablescout.sources.tables import read_table


def clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DESCRIBE rows that name a column, deduplicated and with whitespace trimmed."""
    return items.clean_columns(read_table(spark, data_dir, "describe_rows"))


def table_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment of every crawled table that has one."""
    return items.extract_table_comments(read_table(spark, data_dir, "describe_rows"))


def table_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one item per table comment, before failed tables are filtered out."""
    return items.table_items(table_comments(spark, data_dir))


def column_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one item per column, before failed tables are filtered out."""
    return items.column_items(clean_columns(spark, data_dir))


def skipped_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables skipped in each crawl, with the reason."""
    return crawls.skipped_tables(read_table(spark, data_dir, "describe_rows"))


def harvest_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest all crawls into a table of items: one per commented table and one per column."""
    return harvest.harvest_to_table(
        read_table(spark, data_dir, "describe_rows"), new_work_dir(spark, "harvest")
    )


def harvest_items_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest the latest crawls without misreading partition rows as columns or column types as table comments."""
    return items.harvest_items(read_latest_crawl(spark, data_dir), strict=True).drop(
        "crawl_date"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item from the latest crawls the id it would get in an empty store."""
    harvested = items.harvest_items(read_latest_crawl(spark, data_dir))
    return numbering.assign_ids(harvested.select(*HARVEST_ORDER), HARVEST_ORDER)


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each harvested item to a payload batch."""
    harvested = items.harvest_items(read_table(spark, data_dir, "describe_rows"))
    return numbering.assign_batches(
        checkpoint(harvested.select(*SNAPSHOT_KEY, "row_seq"))
    )


def harvest_to_payload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all crawls' items as JSON payloads, keeping each table's items together, and summarize the payloads."""
    output_dir = new_work_dir(spark, "payloads")
    harvest.harvest_to_payloads(
        read_table(spark, data_dir, "describe_rows"), output_dir
    )
    return harvest.summarize_payloads(spark, output_dir)


def harvest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables found, tables skipped and items produced per crawl."""
    return items.summarize_crawls(read_table(spark, data_dir, "describe_rows"))
