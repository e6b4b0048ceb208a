"""Store maintenance jobs. Each job is idempotent and writes only the data it changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when
from pyspark.sql.types import StructType

from tablescout.operators.constraints import is_accepted, validate_results
from tablescout.operators.crawls import DESCRIBE, DESCRIBE_EXTENDED
from tablescout.operators.joins import null_safe_join, top_n_per_group
from tablescout.schemas import (
    BIGINT,
    OBJECT_KEY,
    STAGED_VECTORS,
    STRING,
    TABLE_KEY,
    record,
)
from tablescout.session import checkpoint
from tablescout.sources.store import SearchStore
from tablescout.sources.table_set import Table

REJECTED_RESULTS = Table(
    "refused_results",
    StructType(STAGED_VECTORS.fields + record(reject_reason=STRING).fields),
    key=("result_id",),
)
PENDING_DESCRIPTIONS = Table(
    "pending_descriptions", record(description=STRING, n_texts=BIGINT)
)


def get_latest_results(validated: DataFrame) -> DataFrame:
    """Return the latest accepted model result for each text, breaking ties by highest ``result_id``."""
    order = [desc("embedded_at"), desc("result_id")]
    return top_n_per_group(validated.filter(is_accepted()), ["text_id"], order, 1).drop(
        "rank", "reject_reason"
    )


def merge_results(results: DataFrame, store: SearchStore) -> DataFrame:
    """Upsert each text's latest valid model result as its vector, and quarantine invalid results.

    Returns the ``text_id``, ``action`` ('inserted' or 'updated') and ``result_id`` of each applied result.
    """
    snapshot = store.contents()
    validated = checkpoint(validate_results(results, snapshot.texts, store.dims))
    latest_results = get_latest_results(validated)
    with store.upserting(latest_results) as txn:
        txn.upsert(REJECTED_RESULTS, validated.filter(~is_accepted()))
    existing = snapshot.vectors.select("text_id", lit("updated").alias("action"))
    actions = latest_results.join(existing, "text_id", "left").fillna(
        {"action": "inserted"}
    )
    return actions.select("text_id", "action", "result_id")


def dedupe(store: SearchStore) -> DataFrame:
    """Deduplicate texts by object key, keeping the latest one with a vector, or the latest if none has one.

    Returns the ``text_id`` and ``n_removed`` of each retained text that had duplicates.
    """
    keyed_texts = store.contents().joined("left").dropna(subset="table_name")
    retained_id = coalesce(
        F.max(when(col("model").isNotNull(), col("text_id"))), F.max("text_id")
    )
    objects = keyed_texts.groupBy(*OBJECT_KEY).agg(
        retained_id.alias("keeper"), (count("*") - 1).alias("n_removed")
    )
    duplicate_keys = checkpoint(objects.filter(col("n_removed") > 0))
    duplicates = null_safe_join(
        store.contents().texts, duplicate_keys, OBJECT_KEY, "inner"
    )
    store.cascade_delete(duplicates.filter(col("text_id") != col("keeper")))
    return duplicate_keys.select(col("keeper").alias("text_id"), "n_removed")


def delete_dropped_tables(crawl: DataFrame, store: SearchStore) -> None:
    """Delete the harvested texts of tables that are missing from the latest ``crawl`` of their catalog.

    Manually written texts are retained, as are texts from catalogs that were not crawled and from
    tables that were listed but could not be described.
    """
    harvested = store.contents().texts.filter(
        col("source_ref").isin(DESCRIBE, DESCRIBE_EXTENDED)
    )
    crawled_tables = crawl.select(*TABLE_KEY).distinct()
    unmatched = null_safe_join(
        harvested.dropna(subset=TABLE_KEY), crawled_tables, TABLE_KEY, "left_anti"
    )
    store.cascade_delete(
        null_safe_join(
            unmatched,
            crawled_tables.select("catalog").distinct(),
            ["catalog"],
            "left_semi",
        )
    )


def backfill_vectors(store: SearchStore, model: str) -> DataFrame:
    """Backfill missing ``model`` vectors by copying them from texts with the same description.

    Distinct descriptions with no vector to copy are queued in ``pending_descriptions``. Returns one
    row per text that was missing a vector, with ``status`` 'copied', 'pending' or 'no_description'.
    """
    contents = store.contents()
    texts = contents.joined("left")
    sources = texts.filter(col("model") == model).dropna(subset="description")
    sources = sources.groupBy("description").agg(F.min("text_id").alias("donor_id"))
    source_vectors = contents.vectors.select(
        col("text_id").alias("donor_id"), "embedding"
    )
    missing = texts.filter(~col("model").eqNullSafe(model))
    missing = missing.select("text_id", "description", col("model").alias("old_model"))
    status = (
        when(col("description").isNull(), "no_description")
        .when(col("donor_id").isNotNull(), "copied")
        .otherwise("pending")
    )
    plan = checkpoint(
        null_safe_join(
            missing, sources.join(source_vectors, "donor_id"), ["description"]
        ).withColumn("status", status)
    )

    copied = plan.filter(col("status") == "copied").withColumns(
        {"model": lit(model), "dims": lit(store.dims)}
    )
    with store.upserting(copied) as txn:
        pending = (
            plan.filter(col("status") == "pending")
            .groupBy("description")
            .agg(count("*").alias("n_texts"))
        )
        txn.replace(PENDING_DESCRIPTIONS, pending)
    return plan.select("text_id", "old_model", "status", "donor_id", "embedding")
