"""Jobs that ingest items into the store from request payloads or directly from a crawl."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct, when

from tablescout import schemas
from tablescout.jobs.harvest import BATCHES_SCHEMA
from tablescout.models.embedding import Embedder, embed_texts
from tablescout.operators.constraints import is_accepted
from tablescout.operators.crawls import skipped_tables
from tablescout.operators.items import harvest_items
from tablescout.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    union_all,
    filter_new_rows,
    deduplicate_rows,
)
from tablescout.operators.numbering import assign_ids
from tablescout.operators.payloads import (
    accepted_count,
    extract_accepted_items,
    parse_payloads,
)
from tablescout.schemas import (
    BIGINT,
    CRAWL_KEY,
    INGEST_REQUESTS,
    OBJECT_KEY,
    SNAPSHOT_KEY,
    STRING,
    TABLE_KEY,
    TIMESTAMP,
    record,
)
from tablescout.session import checkpoint, repartition_if_small
from tablescout.sources.payload_files import read_payloads_as_requests
from tablescout.sources.store import SearchStore
from tablescout.sources.table_set import Table

log = logging.getLogger(__name__)

# One row per payload ingestion attempt. The status is 'stored', 'rejected' or 'rolled_back'.
RECEIPTS = Table("receipts", record(payload_id=BIGINT, status=STRING, n_stored=BIGINT))
FAILED_PAYLOADS = Table(
    "failed_payloads",
    record(
        payload_id=BIGINT,
        received_at=TIMESTAMP,
        body=STRING,
        status=STRING,
        cause=STRING,
    ),
)
SKIPPED_TABLES = Table("skipped_tables", schemas.SKIPPED_TABLES)

ARRIVAL_ORDER = ("received_at", "payload_id", "item_seq")
HARVEST_ORDER = (*TABLE_KEY, "row_seq")


def _read_final_receipts(store: SearchStore) -> DataFrame:
    return store.tables.read(RECEIPTS).filter(col("status") != "rolled_back")


def _embed_text_descriptions(texts: DataFrame, embedder: Embedder) -> DataFrame:
    return embed_texts(texts, "description", embedder)


def ingest(requests: DataFrame, store: SearchStore, embedder: Embedder) -> None:
    """Embed and store the items of each valid payload, assigning new ids in arrival order.

    Each payload is atomic: it is rejected if its body is invalid, and rolled back if any of its
    items fails to embed. Receipts are committed in the same transaction as the texts, so a
    replayed ``payload_id`` is skipped unless it was rolled back.
    """
    requests = repartition_if_small(
        requests.select(*INGEST_REQUESTS.names), "payload_id", unless_split=True
    )
    new_requests = filter_new_rows(
        deduplicate_rows(requests, "payload_id"),
        _read_final_receipts(store),
        "payload_id",
    )
    payloads = checkpoint(
        parse_payloads(new_requests).withColumn(
            "body", when(~is_accepted(), col("body"))
        )
    )
    items = _embed_text_descriptions(
        assign_ids(extract_accepted_items(payloads), ARRIVAL_ORDER, store.last_id),
        embedder,
    )

    failures = (
        items.filter(col("error").isNotNull())
        .groupBy("payload_id")
        .agg(F.min("error").alias("cause"))
    )
    items_to_store = null_safe_join(items, failures, ["payload_id"], "left_anti")
    rejected = payloads.filter(~is_accepted()).withColumnRenamed(
        "reject_reason", "cause"
    )
    rejected = rejected.withColumn("status", lit("rejected"))
    rolled_back = new_requests.join(failures, "payload_id").withColumn(
        "status", lit("rolled_back")
    )
    has_failed = col("cause").isNotNull()
    receipt_columns = {
        "status": when(has_failed, "rolled_back")
        .when(is_accepted(), "stored")
        .otherwise("rejected"),
        "n_stored": when(has_failed, 0).otherwise(accepted_count()),
    }
    with store.appending_items(items_to_store) as txn:
        txn.append(
            RECEIPTS,
            payloads.join(failures, "payload_id", "left").withColumns(receipt_columns),
        )
        txn.append(FAILED_PAYLOADS, union_all(rejected, rolled_back, fill_missing=True))


def ingest_export(
    spark: SparkSession, export_dir: str, store: SearchStore, embedder: Embedder
) -> DataFrame:
    """Ingest a directory written by ``harvest_to_payloads``, in the order the payloads were sent.

    Returns the crawl key, ``batch_no``, ``status`` and ``n_stored`` of each payload. A corrupt payload
    is quarantined in full, and its catalog or batch number may be null.
    """
    requests = read_payloads_as_requests(spark, f"{export_dir}/payloads")
    ingest(requests, store, embedder)
    batches = null_safe_join(
        requests,
        spark.read.schema(BATCHES_SCHEMA).parquet(f"{export_dir}/batches"),
        SNAPSHOT_KEY,
    )
    receipts = batches.select("payload_id", *CRAWL_KEY, "batch_no").join(
        _read_final_receipts(store), "payload_id", "left"
    )
    return receipts.fillna({"status": "rolled_back", "n_stored": 0})


def get_payloads_to_retry(store: SearchStore) -> DataFrame:
    """Return rolled-back requests that have not been stored since, in the input schema of ``ingest``."""
    return filter_new_rows(
        store.tables.read(FAILED_PAYLOADS), _read_final_receipts(store), "payload_id"
    ).select(*INGEST_REQUESTS.names)


def get_ingest_outcomes(store: SearchStore) -> DataFrame:
    """Return each payload's latest status and the number of its texts and vectors currently in the store."""
    status = coalesce(F.max(nullif("status", lit("rolled_back"))), lit("rolled_back"))
    statuses = (
        store.tables.read(RECEIPTS).groupBy("payload_id").agg(status.alias("status"))
    )
    count_exprs = count("*").alias("n_texts"), count("model").alias("n_vectors")
    stored_counts = (
        store.contents().joined("left").groupBy("payload_id").agg(*count_exprs)
    )
    return statuses.join(stored_counts, "payload_id", "left").fillna(
        0, ["n_texts", "n_vectors"]
    )


def append_harvest(
    crawl: DataFrame,
    store: SearchStore,
    embedder: Embedder,
    run_id: str | None = None,
    strict: bool = False,
) -> None:
    """Append every item from one crawl per catalog with a new id, even if its object is already stored.

    Nothing is stored if any item fails to embed. An already committed ``run_id`` is skipped,
    which makes restarts idempotent.
    """
    committed_runs = store.tables.properties.get("harvest_runs", [])
    if run_id in committed_runs:
        log.info("Harvest %s is already in the store", run_id)
        return
    skipped = checkpoint(skipped_tables(crawl))
    items = _embed_text_descriptions(
        assign_ids(harvest_items(crawl, strict, skipped), HARVEST_ORDER, store.last_id),
        embedder,
    )
    with store.appending_items(items) as txn:
        txn.replace(SKIPPED_TABLES, skipped)
        if run_id is not None:
            txn.properties["harvest_runs"] = [*committed_runs, run_id]


def upsert_harvest(
    crawl: DataFrame, store: SearchStore, embedder: Embedder, strict: bool = False
) -> DataFrame:
    """Upsert one crawl per catalog into the store, embedding only new and changed descriptions.

    Each object is matched to its latest stored text. Returns the ``text_id`` and ``action`` of
    every harvested object: 'inserted', 'updated' or 'unchanged'.
    """
    content_columns = ("data_type", "description")
    skipped = checkpoint(skipped_tables(crawl))
    items = harvest_items(crawl, strict, broadcast_if_small(skipped), keep_copies=True)
    combined = union_all(
        items.select(
            *OBJECT_KEY, struct("row_seq", *content_columns, "source_ref").alias("item")
        ),
        store.contents().texts.select(
            *OBJECT_KEY, struct("text_id", *content_columns).alias("old")
        ),
        fill_missing=True,
    )
    # Deduplicate both sides and match them on the object key in a single shuffle.
    paired = combined.groupBy(*OBJECT_KEY).agg(
        F.min("item").alias("item"), F.max("old").alias("old")
    )

    same_type, same_description = (
        col("item")[name].eqNullSafe(col("old")[name]) for name in content_columns
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(same_type & same_description, "unchanged")
        .otherwise("updated")
    )
    matched = checkpoint(
        paired.filter(col("item").isNotNull()).select(
            *OBJECT_KEY,
            "item.*",
            "old.text_id",
            action.alias("action"),
            (~same_description).alias("needs_vector"),
        )
    )
    is_new = col("action") == "inserted"
    objects = union_all(
        matched.filter(~is_new),
        assign_ids(matched.filter(is_new), HARVEST_ORDER, store.last_id),
    )
    vectors = _embed_text_descriptions(objects.filter("needs_vector"), embedder)
    with store.upserting(vectors, objects.filter(col("action") != "unchanged")) as txn:
        txn.replace(SKIPPED_TABLES, skipped)
    return objects.select("text_id", "action")
