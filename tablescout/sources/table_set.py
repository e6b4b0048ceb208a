"""Partitioned Parquet tables under one root folder, with atomic multi-table commits.

Plain Parquet has no transactions. Each transaction writes new partition folders and then commits a small
manifest listing the current ones, so output from an interrupted job is never visible to readers.
Upserts and deletes are copy-on-write: they rewrite the folders containing their keys, so a read is always
a plain scan. Files are never overwritten or deleted. Assumes a single writer; a concurrent one fails on commit.
"""

import copy
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id, substring_index
from pyspark.sql.types import StructType

from tablescout.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    prefilter_by_keys,
    union_all,
)
from tablescout.session import (
    checkpoint,
    create_local_dataframe,
    overriding,
    run_concurrently,
)
from tablescout.sources import files

DAY_WRITTEN = "current_date()"
# Streaming writes fragment partitions. Compact a partition once it spans this many folders.
MAX_FOLDERS_PER_PARTITION = 64
# Maximum number of partitions a task can write concurrently without sorting its rows.
MAX_PARTITIONS_PER_TASK = 8


@dataclass(frozen=True)
class Table:
    """A table definition. Upserts and deletes match on ``key`` using null-safe equality.

    ``partition_by`` is a column name or SQL expression that evaluates to an integer or a date.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: str = DAY_WRITTEN


class TableSet:
    """A snapshot of the tables under ``path``, as of opening or the last commit through this instance.

    ``version`` counts the commits, and ``properties`` holds small JSON values committed with them.
    ``folders`` lists each table's partition folders, relative to ``path`` unless they are linked external data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.version = 0
        self.properties = {}
        self.folders = {}
        if manifest_names := files.list_names(spark, f"{path}/manifests"):
            manifest = json.loads(
                files.read_text(spark, f"{path}/manifests/{manifest_names[-1]}")
            )
            self.version = manifest["version"]
            self.properties = manifest["properties"]
            self.folders = manifest["folders"]

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self.scan(table, self.folders.get(table.name, [])).drop("_folder")

    def paths(self, table: Table) -> list[str]:
        """Return the fewest paths that cover exactly the table's current rows.

        A write folder stands in for its partition folders when all of them are still in use.
        """
        folders = [
            folder if ":" in folder else f"{self.path}/{folder}"
            for folder in self.folders.get(table.name, [])
        ]
        paths = set(folders)
        for write_dir in {
            folder.rpartition("/")[0]
            for folder in folders
            if folder.startswith(f"{self.path}/")
        }:
            if (
                partition_dirs := {
                    f"{write_dir}/{name}"
                    for name in files.list_names(self.spark, write_dir)
                }
            ) <= paths:
                paths = paths - partition_dirs | {write_dir}
        return sorted(paths)

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table, committed or not, adding each row's source folder as ``_folder``."""

        def make_reader():
            return self.spark.read.schema(table.schema)

        scans = [
            make_reader().parquet(folder).withColumn("_folder", lit(folder))
            for folder in folders
            if ":" in folder
        ]
        if managed_paths := [
            f"{self.path}/{folder}" for folder in folders if ":" not in folder
        ]:
            df = (
                make_reader()
                .option("basePath", f"{self.path}/{table.name}")
                .parquet(*managed_paths)
            )
            relative_path = substring_index("_metadata.file_path", "/", -4)
            scans.append(
                df.withColumn("_folder", substring_index(relative_path, "/", 3))
            )
        if not scans:
            return create_local_dataframe(self.spark, [], table.schema)
        return union_all(*(df.select(*table.schema.names, "_folder") for df in scans))

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction and commit its changes atomically if the block succeeds."""
        txn = Transaction(self)
        version = self.version + 1
        yield txn
        txn.flush()
        manifest = {
            "version": version,
            "properties": txn.properties,
            "folders": txn.folders,
        }
        files.write_text(
            self.spark,
            f"{self.path}/manifests/{version:012d}.json",
            json.dumps(manifest),
        )
        self.version, self.properties, self.folders = (
            version,
            txn.properties,
            txn.folders,
        )

    def compact(self, table: Table) -> None:
        """Rewrite a whole table with one folder per partition."""
        with self.transaction() as txn:
            txn.replace(table, self.read(table))

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by older versions and interrupted jobs.

        They are safe to delete only while no job is reading or writing the table set.
        """

        def list_children(folders: Sequence[str]) -> list[str]:
            return [
                f"{parent}/{name}"
                for parent in folders
                for name in files.list_names(self.spark, f"{self.path}/{parent}")
            ]

        referenced = {folder for folders in self.folders.values() for folder in folders}
        return [
            f"{self.path}/{folder}"
            for folder in list_children(list_children(list(self.folders)))
            if folder not in referenced
        ]


class Transaction:
    """Uncommitted changes, invisible to readers. Writes are deferred and run concurrently across tables."""

    def __init__(self, tables: TableSet):
        self.properties, self.folders = copy.deepcopy(
            (tables.properties, tables.folders)
        )
        self._tables = tables
        self._added: dict[str, list[str]] = defaultdict(list)
        self._pending: dict[str, list[Callable]] = defaultdict(list)

    def append(
        self,
        table: Table,
        df: DataFrame,
        tasks: int | None = None,
        in_place: bool = False,
    ) -> None:
        """Append rows. ``tasks`` sets the write parallelism, for rows more expensive than their size suggests.

        ``in_place`` skips the shuffle when the rows are already clustered by partition.
        """
        self._pending[table.name].append(
            partial(self._add, table, df, tasks=tasks, in_place=in_place)
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing all existing rows with the same keys."""
        self._pending[table.name].append(partial(self._add, table, df, replacing=True))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.folders[table.name], self._pending[table.name] = [], []
        self.append(table, df)

    def delete(self, tables: Sequence[Table], keys_df: DataFrame) -> None:
        """Delete all rows matching ``keys_df`` from ``tables``, which must share the same key columns."""
        keys_df = checkpoint(keys_df.select(*tables[0].key))
        for table in tables:
            self._pending[table.name].append(partial(self._remove, table, keys_df))

    def link(self, table: Table, path: str) -> None:
        """Register existing Parquet data as one partition without copying it. It must not be moved or modified."""
        self._record(table, [files.qualify_path(self._tables.spark, path)])

    def written(self, table: Table) -> DataFrame:
        """Read back the rows this transaction adds to a table, for validation before the commit."""
        self.flush()
        return self._tables.scan(table, self._added[table.name]).drop("_folder")

    def flush(self) -> None:
        """Execute all pending writes."""

        def run_sequentially(operations: list[Callable]) -> None:
            for operation in operations:
                operation()

        pending, self._pending = self._pending, defaultdict(list)
        spark = self._tables.spark
        # Spark falls back to a sort-based write as soon as it has this many files open.
        with overriding(
            spark,
            {"spark.sql.maxConcurrentOutputFileWriters": MAX_PARTITIONS_PER_TASK + 1},
        ):
            run_concurrently(
                spark,
                (
                    partial(run_sequentially, operations)
                    for operations in pending.values()
                ),
            )

    def _add(
        self,
        table: Table,
        df: DataFrame,
        replacing: bool = False,
        tasks: int | None = None,
        in_place: bool = False,
    ) -> None:
        new_folders = self._write(table, df, tasks, in_place)
        if replacing and new_folders:
            self._remove(
                table, self._tables.scan(table, new_folders).select(*table.key)
            )
        partition_by_folder = {
            folder: folder.rpartition("/")[2]
            for folder in self.folders.get(table.name, [])
        }
        folder_counts = Counter(partition_by_folder.values())
        if fragmented := [
            folder
            for folder, name in partition_by_folder.items()
            if folder_counts[name] >= MAX_FOLDERS_PER_PARTITION
        ]:
            self._rewrite(table, fragmented, self._tables.scan(table, fragmented))
        self._record(table, new_folders)

    def _remove(self, table: Table, keys_df: DataFrame) -> None:
        if not self.folders.get(table.name):
            return
        existing_df = prefilter_by_keys(
            self._tables.scan(table, self.folders[table.name]), keys_df, table.key
        )
        matched_df = checkpoint(
            null_safe_join(existing_df, keys_df, table.key, "left_semi").select(
                *table.key, "_folder"
            )
        )
        if affected_folders := [
            folder for (folder,) in matched_df.select("_folder").distinct().collect()
        ]:
            deleted_keys_df = broadcast_if_small(matched_df.drop("_folder"))
            retained_df = null_safe_join(
                self._tables.scan(table, affected_folders),
                deleted_keys_df,
                table.key,
                "left_anti",
            )
            self._rewrite(table, affected_folders, retained_df, in_place=True)

    def _rewrite(
        self,
        table: Table,
        folders: Sequence[str],
        df: DataFrame,
        in_place: bool = False,
    ) -> None:
        new_folders = self._write(table, df, in_place=in_place)
        self.folders[table.name] = (
            sorted(set(self.folders[table.name]) - set(folders)) + new_folders
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        tasks: int | None = None,
        in_place: bool = False,
    ) -> list[str]:
        """Write ``df`` to new partition folders and return their relative paths.

        ``in_place`` skips the shuffle, unless a task would then have to write to too many partitions.
        """
        folder = f"{table.name}/write={uuid.uuid4()}"
        partition_col = (
            table.partition_by if table.partition_by in table.schema.names else "part"
        )
        df = df.select(*table.schema.names).withColumn(
            partition_col, expr(table.partition_by)
        )
        if tasks:
            df = df.repartitionByRange(tasks, partition_col, *table.key)
        elif table.partition_by != DAY_WRITTEN and (
            not in_place or _exceeds_concurrent_writers(df, partition_col)
        ):
            # Rebalancing co-locates each partition's rows but splits skewed partitions across tasks.
            df = df.hint("rebalance", partition_col)
        path = f"{self._tables.path}/{folder}"
        df.write.partitionBy(partition_col).parquet(path)
        return [
            f"{folder}/{name}" for name in files.list_names(self._tables.spark, path)
        ]

    def _record(self, table: Table, folders: list[str]) -> None:
        self.folders.setdefault(table.name, []).extend(folders)
        self._added[table.name].extend(folders)


def _exceeds_concurrent_writers(df: DataFrame, column: str) -> bool:
    """Return whether any task holds rows for more partitions than it can write concurrently."""
    task_partitions_df = df.select(
        spark_partition_id().alias("task"), column
    ).distinct()
    return (
        not task_partitions_df.groupBy("task")
        .count()
        .filter(col("count") > MAX_PARTITIONS_PER_TASK)
        .isEmpty()
    )
