"""Streaming job that tracks running crawls to determine which tables are ready to ingest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright, struct, when
from pyspark.sql.streaming import StreamingQuery

from tablescout.operators.crawls import table_crawl_status
from tablescout.operators.items import comment_value, is_column_row, is_comment_row
from tablescout.schemas import (
    BIGINT,
    INT,
    SNAPSHOT_KEY,
    SNAPSHOT_KEY_TYPES,
    STRING,
    TIMESTAMP,
    record,
)
from tablescout.sources.table_set import Table, TableSet
from tablescout.streaming.runner import StreamingQueryRunner
from tablescout.streaming.sinks import make_rollup_sink

TABLE_STATUS = Table(
    "table_status",
    record(
        **SNAPSHOT_KEY_TYPES,
        status=STRING,
        n_column_items=BIGINT,
        table_comment=STRING,
        last_fetched_at=TIMESTAMP,
    ),
    key=SNAPSHOT_KEY,
    partition_by="crawl_date",
)
# A page aggregates 64 consecutive rows of one command's output. ``columns`` is a bitmask with one bit per row.
OUTPUT_PAGES = Table(
    "output_pages",
    record(
        **SNAPSHOT_KEY_TYPES,
        command=STRING,
        page=INT,
        columns=BIGINT,
        error=STRING,
        comment=record(row_seq=INT, text=STRING),
        fetched_at=TIMESTAMP,
    ),
    key=(*SNAPSHOT_KEY, "command", "page"),
    partition_by="crawl_date",
)


def harvest_stream(
    rows: DataFrame, runner: StreamingQueryRunner, output: TableSet
) -> list[StreamingQuery]:
    """Maintain ``table_status``, marking each crawled table as 'incomplete', 'ready' or 'failed'.

    Setting a row's bit is idempotent, so duplicate rows need no deduplication state.
    """
    row_bit = expr("shiftleft(1L, pmod(row_seq, 64))")
    pages = rows.groupBy(
        *SNAPSHOT_KEY, "command", shiftright("row_seq", 6).alias("page")
    ).agg(
        bit_or(when(is_column_row(), row_bit).otherwise(0)).alias("columns"),
        F.min("error").alias("error"),
        F.max(
            when(is_comment_row(), struct("row_seq", comment_value().alias("text")))
        ).alias("comment"),
        F.max("fetched_at").alias("fetched_at"),
    )
    return [
        runner.start(
            "harvest",
            pages,
            make_rollup_sink(
                output, OUTPUT_PAGES, TABLE_STATUS, _aggregate_table_status
            ),
        )
    ]


def _aggregate_table_status(pages: DataFrame) -> DataFrame:
    is_ready = table_crawl_status() == "ready"
    return pages.groupBy(*SNAPSHOT_KEY).agg(
        table_crawl_status().alias("status"),
        when(is_ready, F.sum(bit_count("columns")))
        .otherwise(0)
        .alias("n_column_items"),
        when(is_ready, F.max("comment")["text"]).alias("table_comment"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
