"""Streaming jobs that monitor ingest requests: latest item per object, resent payloads and hourly volume."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    count,
    count_if,
    expr,
    hour,
    lag,
    make_dt_interval,
    min_by,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tablescout.operators.constraints import is_accepted
from tablescout.operators.payloads import (
    accepted_count,
    extract_accepted_items,
    parse_payloads,
)
from tablescout.schemas import (
    BIGINT,
    DATE,
    INT,
    ITEM_TYPES,
    OBJECT_KEY,
    STRING,
    TIMESTAMP,
    record,
)
from tablescout.sources.table_set import Table, TableSet
from tablescout.streaming.runner import StreamingQueryRunner
from tablescout.streaming.sinks import make_rollup_sink, make_upsert_sink

LATEST_ITEMS = Table(
    "latest_items",
    record(
        **ITEM_TYPES,
        payload_id=BIGINT,
        item_seq=INT,
        received_at=TIMESTAMP,
        n_received=BIGINT
    ),
    key=OBJECT_KEY,
)
INVALID_PAYLOADS = Table(
    "invalid_payloads",
    record(payload_id=BIGINT, received_at=TIMESTAMP, body=STRING, reject_reason=STRING),
    key=("payload_id",),
)

_PAYLOAD_STATS_TYPES = {
    "first_payload_id": BIGINT,
    "n_payloads": BIGINT,
    "first_received_at": TIMESTAMP,
    "last_received_at": TIMESTAMP,
}
DAILY_BODY_STATS = Table(
    "body_days",
    record(digest=STRING, day=DATE, **_PAYLOAD_STATS_TYPES),
    key=("digest", "day"),
)
BURSTS = Table("bursts", record(digest=STRING, **_PAYLOAD_STATS_TYPES), key=("digest",))

HOURLY_STATS = Table(
    "hours",
    record(
        hour_start=TIMESTAMP,
        n_payloads=BIGINT,
        n_rejected=BIGINT,
        n_items=BIGINT,
        n_chars=BIGINT,
    ),
    key=("hour_start",),
)


def _deduplicate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["payload_id"].to_numpy(), return_index=True)[1]
            )

    return payloads_df.mapInArrow(
        deduplicate_batches, payloads_df.schema
    ).dropDuplicates(["payload_id"])


def latest_item_stream(
    requests: DataFrame,
    runner: StreamingQueryRunner,
    output: TableSet,
    quarantine: TableSet,
) -> list[StreamingQuery]:
    """Maintain the latest item for each named object, by ``received_at`` rather than arrival order."""
    items_df = extract_accepted_items(
        parse_payloads(_deduplicate_payloads(requests))
    ).dropna(subset="table_name")
    latest_item = F.max(
        struct(
            "received_at",
            "payload_id",
            "item_seq",
            "data_type",
            "description",
            "source_ref",
        )
    )
    latest_df = items_df.groupBy(*OBJECT_KEY).agg(
        latest_item.alias("newest"), count("*").alias("n_received")
    )
    invalid_df = parse_payloads(requests).filter(~is_accepted())
    quarantine_sink = make_upsert_sink(quarantine, INVALID_PAYLOADS)
    return [
        runner.start(
            "latest_items",
            latest_df.select("*", "newest.*"),
            make_upsert_sink(output, LATEST_ITEMS),
        ),
        runner.start(
            "invalid_payloads",
            invalid_df.drop("items"),
            lambda batch_df: quarantine_sink(batch_df.distinct()),
        ),
    ]


def resent_payload_stream(
    requests: DataFrame, runner: StreamingQueryRunner, output: TableSet
) -> list[StreamingQuery]:
    """Maintain bursts: two or more payloads with the same body, each at most 24 hours after the previous one.

    Payloads with the same body and calendar day always belong to the same burst. The stream keeps daily
    aggregates and recomputes a body's bursts whenever one of them changes. This lets a late payload
    merge two bursts, which a session window without a watermark could not emit.
    """
    digests_df = requests.dropna(subset="body").select(
        "payload_id", "received_at", sha2("body", 256).alias("digest")
    )
    daily_df = (
        _deduplicate_payloads(digests_df)
        .groupBy("digest", col("received_at").cast("date").alias("day"))
        .agg(
            F.min(struct("received_at", "payload_id"))["payload_id"].alias(
                "first_payload_id"
            ),
            count("*").alias("n_payloads"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return [
        runner.start(
            "resent_payloads",
            daily_df,
            make_rollup_sink(output, DAILY_BODY_STATS, BURSTS, _aggregate_bursts),
        )
    ]


def _aggregate_bursts(days: DataFrame) -> DataFrame:
    digest_window = Window.partitionBy("digest").orderBy("day")
    gap = col("first_received_at") - lag("last_received_at").over(digest_window)
    flagged_df = days.withColumn("after_pause", gap > expr("INTERVAL 24 HOURS"))
    bursts_df = (
        flagged_df.withColumn("burst", count_if("after_pause").over(digest_window))
        .groupBy("digest", "burst")
        .agg(
            min_by("first_payload_id", "day").alias("first_payload_id"),
            F.sum("n_payloads").alias("n_payloads"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    return bursts_df.filter(col("n_payloads") > 1)


def ingest_volume_stream(
    requests: DataFrame, runner: StreamingQueryRunner, output: TableSet
) -> list[StreamingQuery]:
    """Maintain hourly counts of received and rejected payloads, and of items and characters to embed."""
    n_chars = char_length(array_join("items.description", ""))
    # Avoid date_trunc: it converts through the session time zone and shifts hours that fall in a DST gap.
    midnight = col("received_at").cast("date").cast(TIMESTAMP)
    payloads_df = parse_payloads(requests).select(
        "payload_id",
        (midnight + make_dt_interval(hours=hour("received_at"))).alias("hour_start"),
        is_accepted().alias("accepted"),
        accepted_count().alias("n_items"),
        when(is_accepted(), n_chars).otherwise(0).alias("n_chars"),
    )
    hourly_df = (
        _deduplicate_payloads(payloads_df)
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_payloads"),
            count_if(~col("accepted")).alias("n_rejected"),
            F.sum("n_items").alias("n_items"),
            F.sum("n_chars").alias("n_chars"),
        )
    )
    return [
        runner.start("ingest_volume", hourly_df, make_upsert_sink(output, HOURLY_STATS))
    ]
