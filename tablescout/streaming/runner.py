"""Helpers for reading an inbox folder as a stream and running streaming queries.

No stream sets a watermark, because late data is always accepted. State is therefore never evicted
and must stay small: only ids and aggregates are stored in RocksDB, never request bodies.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablescout.session import disable_union_output_partitioning

MAX_BYTES_PER_BATCH = 256 << 30

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox_dir``, including its subfolders."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    return spark.readStream.schema(schema).options(**options).parquet(inbox_dir)


@dataclass(frozen=True)
class StreamingQueryRunner:
    """Starts streaming queries that checkpoint under ``progress`` and resume from there.

    With a trigger ``interval`` such as "30 seconds", queries run until stopped. Without one, they process
    all available input and terminate.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after a query's first run.
    """

    progress: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, name: str, stream_df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query passing each micro-batch's new and updated rows to ``write_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: write_batch(batch_df)
        )
        spark = stream_df.sparkSession
        disable_union_output_partitioning(spark)
        settings = {
            key: value
            for key, value in _STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _QUERY_START_LOCK, _override_conf(spark, settings):
            return (
                writer.option("checkpointLocation", f"{self.progress}/{name}")
                .trigger(**trigger)
                .start()
            )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
