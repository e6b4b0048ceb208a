"""Queries that create, update, validate and export the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, from_json, lit

from tablescout.jobs import ingest, maintenance
from tablescout.jobs.screening import validate_and_quarantine_results
from tablescout.models.embedding import HashingEmbedder
from tablescout.operators import constraints, store_reports
from tablescout.operators.joins import union_all
from tablescout.plans.inputs import (
    CURRENT_MODEL,
    DIMS,
    create_empty_store,
    create_seeded_store,
    read_store_contents,
    read_latest_crawl,
)
from tablescout.schemas import ITEM_FIELDS, OBJECT_KEY
from tablescout.session import new_work_dir
from tablescout.sources.database import TEXTS_TABLE, VECTORS_TABLE, Database, load_store
from tablescout.sources.store import TEXTS, VECTORS
from tablescout.sources.tables import read_table


def create_search_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored texts and vectors into a new, validated store and return them joined."""
    source_contents = read_store_contents(spark, data_dir)
    store = create_empty_store(spark)
    store.create(source_contents.texts, source_contents.vectors)
    return (
        store.contents()
        .joined("left")
        .select("text_id", *ITEM_FIELDS, "model", "dims", "embedding")
    )


def append_harvest_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest crawls to the store with new ids and return all texts."""
    store = create_seeded_store(spark, data_dir)
    is_new = (col("text_id") > store.last_id).alias("is_new")
    ingest.append_harvest(
        read_latest_crawl(spark, data_dir), store, HashingEmbedder(DIMS)
    )
    return (
        store.contents().joined("left").select("text_id", *ITEM_FIELDS, "model", is_new)
    )


def upsert_harvest_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest crawls into the store and return every text with its merge action."""
    store = create_seeded_store(spark, data_dir)
    actions = ingest.upsert_harvest(
        read_latest_crawl(spark, data_dir), store, HashingEmbedder(DIMS)
    )
    texts = (
        store.contents()
        .joined("left")
        .join(actions, "text_id", "left")
        .fillna({"action": "kept"})
    )
    return texts.select("text_id", *ITEM_FIELDS, "action", "model")


def merge_staged_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged results and return every vector with its merge action."""
    store = create_seeded_store(spark, data_dir)
    actions = maintenance.merge_results(
        read_table(spark, data_dir, "staged_vectors"), store
    )
    return (
        store.contents()
        .vectors.join(actions, "text_id", "left")
        .fillna({"action": "kept"})
    )


def dedupe_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicates created by repeated harvests and return the remaining texts."""
    store = create_seeded_store(spark, data_dir)
    removed_counts = maintenance.dedupe(store)
    texts = (
        store.contents()
        .joined("left")
        .join(removed_counts, "text_id", "left")
        .fillna({"n_removed": 0})
    )
    return texts.select(
        "text_id",
        *ITEM_FIELDS,
        col("model").isNotNull().alias("has_vector"),
        "n_removed"
    )


def cascade_delete_dropped_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the texts and vectors of tables dropped from the catalog and return the remaining ids."""
    store = create_seeded_store(spark, data_dir)
    maintenance.delete_dropped_tables(read_latest_crawl(spark, data_dir), store)
    remaining_by_table = {
        table.name: store.tables.read(table) for table in (TEXTS, VECTORS)
    }
    return union_all(
        *(
            df.select(lit(name).alias("store_table"), "text_id")
            for name, df in remaining_by_table.items()
        )
    )


def backfill_missing_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing current-model vectors from texts with the same description, and queue the rest."""
    return maintenance.backfill_vectors(
        create_seeded_store(spark, data_dir), CURRENT_MODEL
    )


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged result against the store's constraints and quarantine the invalid ones."""
    validated = validate_and_quarantine_results(
        read_table(spark, data_dir, "staged_vectors"),
        DIMS,
        new_work_dir(spark, "refused-results"),
    )
    return validated.select(
        "result_id",
        "text_id",
        array_size("embedding").alias("n_elements"),
        "reject_reason",
    )


def orphan_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged results whose ``text_id`` has no matching text."""
    staged_vectors = read_table(spark, data_dir, "staged_vectors").select(
        "result_id", "text_id", "model", "embedded_at"
    )
    return constraints.find_orphan_vectors(
        staged_vectors, read_table(spark, data_dir, "object_texts")
    )


def duplicate_vector_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that would be null or duplicated if the staged results were appended to the vector table."""
    stored_vectors = read_table(spark, data_dir, "text_vectors")
    staged_vectors = read_table(spark, data_dir, "staged_vectors")
    return constraints.find_duplicate_vector_keys(stored_vectors, staged_vectors)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully qualified column names that are duplicated or partly null, and so invalid as primary keys."""
    columns = read_table(spark, data_dir, "object_texts").filter(
        col("obj_type") == "column"
    )
    return constraints.find_duplicate_keys(columns, OBJECT_KEY).drop("obj_type")


def reingested_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that are stored more than once, with their number of distinct versions."""
    return store_reports.find_reingested_objects(
        read_table(spark, data_dir, "object_texts")
    )


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, distinct descriptions and description lengths per catalog and object type."""
    return store_reports.profile_store(read_store_contents(spark, data_dir))


def similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's five most similar columns in other tables."""
    return store_reports.find_similar_columns(
        read_store_contents(spark, data_dir).of_model(CURRENT_MODEL)
    )


def synonym_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the columns in each namespace that have near-duplicate embeddings."""
    return store_reports.find_synonym_column_groups(
        read_store_contents(spark, data_dir).of_model(CURRENT_MODEL)
    )


def load_store_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store into the database in ``spark.tablescout.database.url`` and read it back joined.

    A local session without that setting makes a dry run against Derby inside its own process.
    """
    database = Database.configured(spark, allow_embedded=True)
    load_store(read_store_contents(spark, data_dir), database)
    vectors = database.read(VECTORS_TABLE).withColumn(
        "embedding", from_json("embedding", "array<float>")
    )
    return database.read(TEXTS_TABLE).join(vectors, "text_id", "left")
