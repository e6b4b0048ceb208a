"""Spark session defaults, shared working directories and helpers common to all jobs."""

import atexit
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BYTES_WORTH_A_TASK = 256 << 10
_BYTES_PER_SCAN_TASK = 4 << 20
_ROWS_PER_BATCH = (
    "spark.sql.parquet.columnarReaderBatchSize",
    "spark.sql.execution.arrow.maxRecordsPerBatch",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works in any other session."""
    builder = SparkSession.builder.appName("tablescout").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def disable_union_output_partitioning(spark: SparkSession) -> None:
    """Disable partition-preserving unions, unless the option is explicitly set in the session.

    Spark 4.1.2 can plan a shuffle join on the assumption that a union preserves its inputs' partitioning
    and then not preserve it, which fails with "Can't zip RDDs with unequal numbers of partitions".
    """
    if spark.conf.get("spark.sql.unionOutputPartitioning", None) is None:
        spark.conf.set("spark.sql.unionOutputPartitioning", "false")


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override Spark settings. Overrides are session-wide, so use them only for performance tuning."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_batch_size(spark: SparkSession, max_rows: int) -> AbstractContextManager:
    """Return a context manager that caps the Parquet reader and Arrow batch sizes at ``max_rows``."""
    keys_over_limit = (
        key for key in _ROWS_PER_BATCH if not 0 < int(spark.conf.get(key)) <= max_rows
    )
    return overriding(spark, dict.fromkeys(keys_over_limit, max_rows))


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tablescout-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def split_into_chunks(
    rows: DataFrame, column: str, rows_per_chunk: int
) -> list[DataFrame]:
    """Hash-partition ``rows`` by ``column`` into chunks, each of which reads only its own files."""
    n_chunks = math.ceil(rows.count() / rows_per_chunk)
    if n_chunks <= 1:
        return [rows] * n_chunks
    work_dir = new_work_dir(rows.sparkSession, "steps")
    rows.withColumn("step", pmod(xxhash64(column), n_chunks)).write.partitionBy(
        "step"
    ).parquet(work_dir)
    partitioned = rows.sparkSession.read.parquet(work_dir)
    return [
        partitioned.where(col("step") == chunk_id).drop("step")
        for chunk_id in range(n_chunks)
    ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. It is cheap but rough, so use it only for performance tuning."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(
    rows: DataFrame, key: str, unless_split: bool = False
) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work. Large inputs are returned unchanged.

    Spark sizes tasks by bytes, so it would assign a few megabytes to one task regardless of compute cost.
    ``unless_split`` also skips inputs that already have enough files to be scanned in parallel.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    n_partitions = min(parallelism, size_bytes // _BYTES_WORTH_A_TASK)
    if (
        n_partitions <= 1
        or size_bytes >= parallelism * _BYTES_PER_SCAN_TASK
        or (unless_split and len(rows.inputFiles()) >= n_partitions)
    ):
        return rows
    return rows.repartition(n_partitions, key)


def collect_bounded(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if there are more than ``max_rows``."""
    head = rows.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer and whose scan needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], threads: int = 8
) -> list:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
