"""Queries that publish and validate the bank's documented gold tables."""

from pyspark.sql import DataFrame, SparkSession

from tablescout.jobs.provision import (
    FOREIGN_KEYS,
    GOLD_TABLES,
    SOURCE_TABLES,
    provision_gold,
)
from tablescout.operators.constraints import find_key_violations
from tablescout.session import new_work_dir
from tablescout.sources.catalog import profile_tables
from tablescout.sources.tables import read_table

NAMESPACE = "gold"


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five source tables to publish, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five gold tables to the session's catalog and list the tables in their namespace."""
    catalog = spark.catalog.currentCatalog()
    return provision_gold(
        spark,
        read_sources(spark, data_dir),
        catalog,
        NAMESPACE,
        new_work_dir(spark, NAMESPACE),
    )


def provision_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five gold tables and return each column's type, comments and value count."""
    publish_tables(spark, data_dir)
    return profile_tables(
        spark, spark.catalog.currentCatalog(), NAMESPACE, list(GOLD_TABLES)
    )


def gold_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate primary keys and orphaned foreign keys in the five source tables."""
    return find_key_violations(read_sources(spark, data_dir), FOREIGN_KEYS)
