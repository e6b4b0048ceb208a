"""Queries that run exact search over the store and evaluate the results."""

from pyspark.sql import DataFrame, SparkSession

from tablescout.functions.vectors import is_nonzero
from tablescout.models.embedding import HashingEmbedder
from tablescout.operators import evaluation, retrieval
from tablescout.operators.context import attach_texts
from tablescout.operators.questions import (
    DEFAULT_TOP_K,
    get_requests_with_embedding,
    with_top_k,
)
from tablescout.plans.inputs import (
    CURRENT_MODEL,
    DIMS,
    read_store_contents,
    read_latest_crawl,
    read_saved_questions,
)
from tablescout.schemas import REFERENCE_FIELDS
from tablescout.search import knn
from tablescout.search.space import cosine
from tablescout.sources.tables import read_table

# Table and column names add many distinct tokens, so use more hash buckets than for descriptions alone.
NAME_SEARCH_DIMS = 256


def nearest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 stored items nearest to the first saved question."""
    store = read_store_contents(spark, data_dir)
    question = (
        read_saved_questions(spark, data_dir)
        .orderBy("question_id")
        .select("embedding")
        .first()
    )
    query_vector, k = (
        (question.embedding, DEFAULT_TOP_K) if question else ([0.0] * DIMS, 0)
    )
    hits = attach_texts(knn.nearest(store.vectors, query_vector, k), store.texts)
    return hits.select("rank", "text_id", "distance", *REFERENCE_FIELDS)


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest vectors by Euclidean distance for each saved question, up to its ``top_k``."""
    return retrieval.search(
        read_saved_questions(spark, data_dir), read_store_contents(spark, data_dir)
    )


def knn_join_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's 12 nearest vectors by cosine distance, among those from the same model."""
    requests = get_requests_with_embedding(
        read_table(spark, data_dir, "ask_requests")
    ).filter(is_nonzero())
    vectors = (
        read_store_contents(spark, data_dir)
        .of_model(CURRENT_MODEL)
        .vectors.filter(is_nonzero())
    )
    hits = knn.knn_join(with_top_k(requests, DEFAULT_TOP_K), vectors, cosine(DIMS))
    return hits.withColumnRenamed("question_id", "request_id")


def distinct_object_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved questions, deduplicating each question's hits by object."""
    return retrieval.distinct_object_search(
        read_saved_questions(spark, data_dir), read_store_contents(spark, data_dir)
    )


def intent_scoped_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved questions, restricting those that ask for a table to table items."""
    return retrieval.intent_scoped_search(
        read_saved_questions(spark, data_dir), read_store_contents(spark, data_dir)
    )


def rank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tables for each saved question, counting column hits towards their table's score."""
    return retrieval.rank_tables(
        read_saved_questions(spark, data_dir), read_store_contents(spark, data_dir)
    )


def search_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved questions against each item's concatenated table name, column name and description."""
    questions = read_saved_questions(spark, data_dir)
    texts = read_table(spark, data_dir, "object_texts")
    return retrieval.search_with_names(
        questions, texts, HashingEmbedder(NAME_SEARCH_DIMS)
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run vector and keyword search for the saved questions and merge the results with reciprocal rank fusion."""
    return retrieval.hybrid_search(
        read_saved_questions(spark, data_dir), read_store_contents(spark, data_dir)
    )


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate and mean reciprocal rank (MRR) of the expected table over the labelled questions."""
    return evaluation.retrieval_quality(
        read_saved_questions(spark, data_dir), read_store_contents(spark, data_dir)
    )


def metric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved question's hits under Euclidean and cosine distance."""
    vectors = read_table(spark, data_dir, "text_vectors")
    return evaluation.metric_agreement(
        read_saved_questions(spark, data_dir), vectors, DIMS
    )


def most_cited_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the logged requests cite each stored table, including tables that are never cited."""
    return evaluation.most_cited_tables(
        read_table(spark, data_dir, "ask_requests"),
        read_store_contents(spark, data_dir),
    )


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged questions that have no close match in the store."""
    requests = read_table(spark, data_dir, "ask_requests")
    vectors = read_table(spark, data_dir, "text_vectors")
    return evaluation.unanswered_questions(requests, vectors, DIMS)


def stale_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved questions' hits whose table or column was dropped or whose data type changed."""
    questions = read_saved_questions(spark, data_dir)
    store = read_store_contents(spark, data_dir)
    return evaluation.stale_references(
        questions, store, read_latest_crawl(spark, data_dir)
    )
