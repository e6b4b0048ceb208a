"""Backfill a streaming job from a table of historical input."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from tablescout.session import estimated_bytes, new_work_dir
from tablescout.sources import files
from tablescout.streaming.runner import (
    StreamingQueryRunner,
    await_all,
    read_inbox_stream,
)

_BYTES_PER_STATE_PARTITION = 1 << 20


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame, StreamingQueryRunner], Sequence[StreamingQuery]],
    num_batches: int = 3,
) -> None:
    """Replay all rows of ``df``, unchanged and in random batches, through the job launched by ``start_job``.

    For each batch, the job resumes from its checkpoint, processes all available input and stops.
    """
    spark = df.sparkSession
    work_dir = new_work_dir(spark, "replay")
    staging_dir = f"{work_dir}/outbox"
    inbox_dir = f"{work_dir}/inbox"
    df.withColumn("delivery", floor(rand(seed=0) * num_batches)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    files.make_folder(spark, inbox_dir)
    # AQE cannot coalesce state partitions, and each one adds a state store to open and commit.
    target_partitions = max(2, estimated_bytes(df) // _BYTES_PER_STATE_PARTITION)
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runner = StreamingQueryRunner(
        f"{work_dir}/progress", state_partitions=min(target_partitions, max_partitions)
    )
    for batch_dir in files.list_names(spark, staging_dir):
        files.rename(spark, f"{staging_dir}/{batch_dir}", f"{inbox_dir}/{batch_dir}")
        await_all(start_job(read_inbox_stream(spark, inbox_dir, df.schema), runner))
