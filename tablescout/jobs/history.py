"""Maintain an SCD Type 2 history of each column's data type and comment."""

from pyspark.sql import DataFrame

from tablescout.operators.history import (
    COLUMN_KEY,
    get_column_snapshots,
    build_column_versions,
    merge_versions,
)
from tablescout.operators.joins import null_safe_join
from tablescout.schemas import (
    DATE,
    INT,
    SNAPSHOT_KEY,
    SNAPSHOT_KEY_TYPES,
    STRING,
    record,
)
from tablescout.session import checkpoint
from tablescout.sources.table_set import Table, TableSet

VERSIONS = Table(
    "versions",
    record(
        **dict.fromkeys(COLUMN_KEY, STRING),
        version=INT,
        data_type=STRING,
        comment=STRING,
        valid_from=DATE,
        valid_to=DATE,
    ),
    key=(*COLUMN_KEY, "version"),
)
MERGED_TABLE_CRAWLS = Table("merged_sightings", record(**SNAPSHOT_KEY_TYPES))


def merge_crawls(crawl_df: DataFrame, history: TableSet) -> None:
    """Merge completed crawls into the history in any order, skipping table snapshots that were already merged."""
    merged_keys_df = history.read(MERGED_TABLE_CRAWLS)
    snapshots_df = checkpoint(
        get_column_snapshots(
            null_safe_join(crawl_df, merged_keys_df, SNAPSHOT_KEY, "left_anti")
        )
    )
    updates_df = (
        merge_versions(history.read(VERSIONS), merged_keys_df, snapshots_df)
        if history.version
        else build_column_versions(snapshots_df)
    )
    with history.transaction() as txn:
        txn.upsert(VERSIONS, updates_df)
        txn.append(MERGED_TABLE_CRAWLS, snapshots_df.select(*SNAPSHOT_KEY).distinct())
