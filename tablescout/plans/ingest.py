"""Queries that validate ingest requests, embed descriptions and populate a store."""

from pyspark.sql import DataFrame, SparkSession

from tablescout.jobs import harvest, ingest, reembed
from tablescout.jobs.screening import validate_and_quarantine_payloads
from tablescout.models.embedding import HashingEmbedder, LengthLimitedEmbedder
from tablescout.models.services import hosted_embedder
from tablescout.operators import payloads
from tablescout.operators.joins import null_safe_join, union_all
from tablescout.plans.inputs import DIMS, create_empty_store, create_output_tables
from tablescout.schemas import ITEM_FIELDS
from tablescout.session import new_work_dir
from tablescout.sources.payload_files import read_requests, write_requests
from tablescout.sources.store import VECTORS, SearchStore
from tablescout.sources.table_set import TableSet
from tablescout.sources.tables import read_table


def read_ingested_items(store: SearchStore) -> DataFrame:
    """Return every stored text with its vector and source payload id."""
    items = store.contents().joined()
    return items.select(
        "payload_id", "item_seq", "text_id", *ITEM_FIELDS, "model", "dims", "embedding"
    )


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt for each ingest request, with its accepted item count or rejection reason."""
    return payloads.build_ingest_receipts(
        payloads.parse_payloads(read_table(spark, data_dir, "ingest_requests"))
    )


def validate_payload_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests as JSON files, flatten them into items and return each item with any rejection reason."""
    landing_dir = new_work_dir(spark, "requests")
    write_requests(read_table(spark, data_dir, "ingest_requests"), landing_dir)
    return validate_and_quarantine_payloads(
        read_requests(spark, landing_dir), new_work_dir(spark, "screened")
    )


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all requests into an empty store and return the ingested items."""
    store = create_empty_store(spark)
    ingest.ingest(
        read_table(spark, data_dir, "ingest_requests"), store, HashingEmbedder(DIMS)
    )
    return read_ingested_items(store)


def ingest_payload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every crawl as JSON payloads, ingest them into an empty store in send order, and return the items."""
    export_dir = new_work_dir(spark, "export")
    store = create_empty_store(spark)
    harvest.harvest_to_payloads(
        read_table(spark, data_dir, "describe_rows"), export_dir
    )
    batches = ingest.ingest_export(spark, export_dir, store, HashingEmbedder(DIMS))
    items = null_safe_join(
        read_ingested_items(store),
        batches.select("payload_id", "crawl_date", "batch_no"),
        ["payload_id"],
    )
    return items.select(
        "text_id",
        "crawl_date",
        "batch_no",
        "item_seq",
        *ITEM_FIELDS,
        "model",
        "dims",
        "embedding"
    )


def ingest_with_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a model that fails on empty or overlong descriptions, and count the rows stored per payload."""
    store = create_empty_store(spark)
    ingest.ingest(
        read_table(spark, data_dir, "ingest_requests"),
        store,
        LengthLimitedEmbedder(HashingEmbedder(DIMS)),
    )
    return ingest.get_ingest_outcomes(store)


def embed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed every stored description with the hashing model and return the new vector table."""
    output_tables = create_output_tables(spark, "vectors")
    reembed.embed_descriptions(
        read_table(spark, data_dir, "object_texts"),
        HashingEmbedder(DIMS),
        output_tables,
    )
    return output_tables.read(VECTORS)


def hosted_model_embeddings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Embed every description with the session's hosted model and return each text's vector metadata or failure reason.

    Pass the ``folder`` of an interrupted run to resume it. If the session has no endpoint, this does a dry run
    against the offline stub, which fails some calls so that they are retried.
    """
    output_tables = TableSet(spark, folder or new_work_dir(spark, "vectors"))
    texts = read_table(spark, data_dir, "object_texts")
    reembed.embed_descriptions(
        texts, hosted_embedder(spark, allow_offline=True), output_tables
    )
    return union_all(
        output_tables.read(VECTORS).drop("embedding"),
        reembed.get_unembedded_texts(output_tables),
        fill_missing=True,
    )
