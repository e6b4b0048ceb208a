"""Harvest crawls into an items table or payload files.

Each job writes to a hidden staging directory and renames it to ``output`` on completion. An interrupted
job is safe to rerun; a completed ``output`` is left unchanged. ``output/skipped`` lists the tables that
produced no items because they could not be described, along with the reason.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    concat_ws,
    element_at,
    size,
    struct,
)

from tablescout.operators.crawls import skipped_tables
from tablescout.operators.items import harvest_items
from tablescout.operators.joins import null_safe_join
from tablescout.operators.numbering import BATCH_SIZE, assign_table_batches
from tablescout.schemas import (
    CRAWL_KEY,
    DATE,
    INT,
    ITEM_TYPES,
    SNAPSHOT_KEY,
    SNAPSHOT_KEY_TYPES,
    SKIPPED_TABLES,
    record,
)
from tablescout.session import checkpoint, run_concurrently
from tablescout.sources import files
from tablescout.sources.catalog import scan_tables, snapshot_tables
from tablescout.sources.payload_files import read_payloads, write_payloads

log = logging.getLogger(__name__)

ITEMS_SCHEMA = record(crawl_date=DATE, row_seq=INT, **ITEM_TYPES)
# Batch numbers, keyed by the first table in each batch.
BATCHES_SCHEMA = record(**SNAPSHOT_KEY_TYPES, batch_no=INT)


def _export_harvest(
    crawl_df: DataFrame,
    output: str,
    strict: bool,
    write_items: Callable[[DataFrame, str], None],
) -> None:
    spark = crawl_df.sparkSession
    if files.exists(spark, f"{output}/skipped"):
        log.warning("%s is already complete and is left as it is", output)
        return
    with files.publishing(spark, output) as staging_dir:
        skipped_tables(crawl_df).write.parquet(f"{staging_dir}/skipped")
        skipped_df = spark.read.schema(SKIPPED_TABLES).parquet(f"{staging_dir}/skipped")
        write_items(harvest_items(crawl_df, strict, skipped_df), staging_dir)
    log.info("Harvest complete; skipped tables are listed in %s/skipped", output)


def harvest_to_table(
    crawl_df: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write the items harvested from ``crawl_df`` to ``output/items`` and return that table."""
    _export_harvest(
        crawl_df,
        output,
        strict,
        lambda items_df, staging_dir: items_df.write.parquet(f"{staging_dir}/items"),
    )
    return crawl_df.sparkSession.read.schema(ITEMS_SCHEMA).parquet(f"{output}/items")


def harvest(
    spark: SparkSession,
    catalog: str,
    snapshot_dir: str,
    namespaces: Sequence[str] | None = None,
    label: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Crawl a live catalog into the new directory ``snapshot_dir`` and return its items."""
    return harvest_items(
        snapshot_tables(scan_tables(spark, catalog, namespaces), snapshot_dir, label),
        strict,
    )


def harvest_to_payloads(
    crawl_df: DataFrame, output: str, batch_size: int = BATCH_SIZE, strict: bool = False
) -> None:
    """Write the items as JSON payloads to ``output/payloads`` and the batch numbers to ``output/batches``."""

    def write_outputs(items_df: DataFrame, staging_dir: str) -> None:
        items_df = checkpoint(items_df)
        table_batches_df = checkpoint(assign_table_batches(items_df, batch_size))
        first_table = F.min(struct("namespace", "table_name")).alias("first")
        batches_df = (
            table_batches_df.groupBy(*CRAWL_KEY, "batch_no")
            .agg(first_table)
            .select(*CRAWL_KEY, "first.*", "batch_no")
        )
        writes = [
            partial(
                write_payloads,
                null_safe_join(items_df, table_batches_df, SNAPSHOT_KEY),
                f"{staging_dir}/payloads",
            ),
            partial(batches_df.write.parquet, f"{staging_dir}/batches"),
        ]
        run_concurrently(crawl_df.sparkSession, writes)

    _export_harvest(crawl_df, output, strict, write_outputs)


def summarize_payloads(spark: SparkSession, output: str) -> DataFrame:
    """Return the batch number, size and table range of each payload written by ``harvest_to_payloads``."""
    first_item = element_at("items", 1)
    last_item = element_at("items", -1)
    distinct_tables = array_distinct(arrays_zip("items.namespace", "items.table_name"))
    summary_df = read_payloads(spark, f"{output}/payloads").select(
        "crawl_date",
        *(
            first_item[name].alias(name)
            for name in ("catalog", "namespace", "table_name")
        ),
        size(distinct_tables).cast("bigint").alias("n_tables"),
        size("items").cast("bigint").alias("n_items"),
        concat_ws(".", first_item["namespace"], first_item["table_name"]).alias(
            "first_table"
        ),
        concat_ws(".", last_item["namespace"], last_item["table_name"]).alias(
            "last_table"
        ),
    )
    joined_df = null_safe_join(
        summary_df,
        spark.read.schema(BATCHES_SCHEMA).parquet(f"{output}/batches"),
        SNAPSHOT_KEY,
    )
    return joined_df.select(
        *CRAWL_KEY, "batch_no", "n_tables", "n_items", "first_table", "last_table"
    )
