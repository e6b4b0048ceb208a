"""Read and write payloads as JSON Lines: raw documents from a harvest, or logged requests with their ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    inline,
    timestamp_add,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tablescout.operators.numbering import assign_ids
from tablescout.operators.payloads import build_payloads
from tablescout.schemas import (
    DATE,
    INGEST_REQUESTS,
    ITEM_TYPES,
    STRING,
    TABLE_KEY,
    TIMESTAMP,
    record,
)

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def write_payloads(batched_items: DataFrame, path: str) -> None:
    """Write each batch as a single-line ``{"items": [...]}`` document, partitioned by crawl date."""
    build_payloads(batched_items).select("crawl_date", "body").write.partitionBy(
        "crawl_date"
    ).text(path)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``items`` and ``crawl_date`` of each document written by ``write_payloads``."""
    schema = record(items=ArrayType(record(**ITEM_TYPES)), crawl_date=DATE)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_payloads_as_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read payload documents as ingest requests, each with its crawl date and the table key of its first item.

    ``received_at`` is the crawl date plus one microsecond per request, in send order. Batches contain tables
    in name order, so sorting by first table reproduces that order. Ids are content hashes, so re-ingesting
    a directory is idempotent.
    """
    first_item = get(
        from_json(
            "body", record(items=ArrayType(record(**dict.fromkeys(TABLE_KEY, STRING))))
        )["items"],
        0,
    )
    documents_df = (
        spark.read.schema("body string, crawl_date date")
        .text(path)
        .select("*", inline(array(first_item)))
    )
    payloads_df = documents_df.withColumn("payload_id", xxhash64("crawl_date", "body"))
    sequenced_df = assign_ids(
        payloads_df.distinct(), ["crawl_date", *TABLE_KEY, "payload_id"], name="turn"
    )
    received_at = timestamp_add(
        "MICROSECOND", "turn", col("crawl_date").cast(TIMESTAMP)
    )
    return sequenced_df.withColumn("received_at", received_at).drop("turn")


def write_requests(requests: DataFrame, path: str) -> None:
    """Write one JSON record per ingest request. The body stays a string because it may be malformed."""
    requests.select(*INGEST_REQUESTS.names).write.options(**_JSON_OPTIONS).json(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read ingest requests from a directory of JSON records. Fails fast if a record itself is corrupt."""
    return (
        spark.read.schema(INGEST_REQUESTS)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )
