"""Queries that report on the crawled catalogs: inventory, documentation, schema changes and key hints."""

from pyspark.sql import DataFrame, SparkSession

from tablescout.jobs.history import VERSIONS, merge_crawls
from tablescout.operators import documentation, history, inventory, key_hints
from tablescout.operators.crawls import extract_declared_columns
from tablescout.plans.inputs import create_output_tables, read_latest_crawl
from tablescout.sources.tables import read_table


def table_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current table's type, format, owner, location and partitioning."""
    return inventory.extract_table_details(read_latest_crawl(spark, data_dir))


def table_crawl_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table seen in any crawl is readable, failing or dropped."""
    return inventory.get_table_crawl_status(
        read_table(spark, data_dir, "describe_rows")
    )


def documentation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of columns that have a comment and so can be found by semantic search."""
    return documentation.documentation_coverage(
        extract_declared_columns(read_latest_crawl(spark, data_dir))
    )


def column_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column names declared with multiple data types, along with the most common type of each."""
    return documentation.column_type_conflicts(
        extract_declared_columns(read_latest_crawl(spark, data_dir))
    )


def suggest_missing_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a comment for each undocumented column, taken from columns with the same name and type."""
    return documentation.suggest_missing_comments(
        extract_declared_columns(read_latest_crawl(spark, data_dir))
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column additions, removals, type changes and comment changes between consecutive crawls."""
    return history.detect_schema_drift(
        history.get_column_snapshots(read_table(spark, data_dir, "describe_rows"))
    )


def column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all crawls into an SCD Type 2 history of each column's type and comment, and read it back."""
    output = create_output_tables(spark, "history")
    merge_crawls(read_table(spark, data_dir, "describe_rows"), output)
    return output.read(VERSIONS)


def key_hint_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ``(table.column)`` foreign key hint found in a comment, and whether its target exists."""
    return key_hints.resolve_key_hints(read_latest_crawl(spark, data_dir))


def joinable_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of tables that can be joined directly or transitively."""
    return key_hints.find_joinable_table_groups(read_latest_crawl(spark, data_dir))


def missing_table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables that depend on a missing table, directly or transitively through key hints."""
    return key_hints.compute_missing_table_impact(read_latest_crawl(spark, data_dir))
