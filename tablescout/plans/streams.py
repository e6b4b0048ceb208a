"""Queries that replay a table through a streaming job, with restarts, and return the job's final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablescout.jobs.ask import ANSWERS
from tablescout.models.answering import FirstLineAnswerer
from tablescout.models.embedding import HashingEmbedder
from tablescout.plans.index import build_untrained_index
from tablescout.plans.ingest import read_ingested_items
from tablescout.plans.inputs import (
    DIMS,
    create_empty_store,
    create_output_tables,
    read_store_contents,
)
from tablescout.sources.tables import read_table
from tablescout.streaming import crawls, requests, services
from tablescout.streaming.replay import replay


def ingest_payload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each streamed payload exactly once and return the items in the final store."""
    store = create_empty_store(spark)
    job = partial(services.ingest_stream, store=store, embedder=HashingEmbedder(DIMS))
    replay(read_table(spark, data_dir, "ingest_requests"), job)
    return read_ingested_items(store)


def ask_question_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each streamed question exactly once and return all answers."""
    output = create_output_tables(spark, "answers")
    store = read_store_contents(spark, data_dir)
    job = partial(
        services.ask_stream, store=store, answerer=FirstLineAnswerer(), output=output
    )
    replay(read_table(spark, data_dir, "ask_requests"), job)
    return output.read(ANSWERS).select(
        "request_id", "asked_at", "question", "reference_ids", "answer"
    )


def ivf_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed embedding results into an IVF index and return its final entries."""
    index = build_untrained_index(spark, data_dir)
    job = partial(
        services.index_stream,
        texts=read_table(spark, data_dir, "object_texts"),
        index=index,
    )
    replay(read_table(spark, data_dir, "staged_vectors"), job)
    return index.lists().select("text_id", "list_id", "distance", "result_id")


def harvest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble crawled tables from out-of-order rows and return their final status."""
    output = create_output_tables(spark, "crawls")
    replay(
        read_table(spark, data_dir, "describe_rows"),
        partial(crawls.harvest_stream, output=output),
    )
    return output.read(crawls.TABLE_STATUS)


def latest_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest description of each object in the payload stream."""
    output = create_output_tables(spark, "latest-items")
    job = partial(
        requests.latest_item_stream,
        output=output,
        quarantine=create_output_tables(spark, "quarantine"),
    )
    replay(read_table(spark, data_dir, "ingest_requests"), job)
    return output.read(requests.LATEST_ITEMS)


def resent_payload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of retried payloads, which create duplicate items in the store."""
    output = create_output_tables(spark, "bursts")
    replay(
        read_table(spark, data_dir, "ingest_requests"),
        partial(requests.resent_payload_stream, output=output),
    )
    return output.read(requests.BURSTS).drop("digest")


def ingest_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly payload counts and the volume of text sent to the embedding model."""
    output = create_output_tables(spark, "volume")
    replay(
        read_table(spark, data_dir, "ingest_requests"),
        partial(requests.ingest_volume_stream, output=output),
    )
    return output.read(requests.HOURLY_STATS)
