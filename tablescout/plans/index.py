"""Approximate nearest neighbour queries: IVF indexes, vector compression and dimensionality reduction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tablescout.jobs import indexing, training
from tablescout.operators.evaluation import recall_by_probes
from tablescout.operators.questions import (
    DEFAULT_TOP_K,
    get_requests_with_embedding,
    with_top_k,
)
from tablescout.plans.inputs import DIMS, read_saved_questions
from tablescout.search.clustering import assign_lists
from tablescout.search.compression import (
    COMPRESSED_SCHEMA,
    compress_vectors,
    compressed_search,
)
from tablescout.search.space import cosine
from tablescout.session import new_work_dir
from tablescout.sources.index import VectorIndex
from tablescout.sources.tables import read_table


def build_untrained_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    """Build a new index of the stored vectors, using the first 100 distinct vectors as centroids."""
    vectors = read_table(spark, data_dir, "text_vectors")
    index = VectorIndex(spark, new_work_dir(spark, "index"), cosine(DIMS))
    indexing.build_ivf_index(
        vectors,
        index,
        centroids=indexing.first_vectors_as_centroids(vectors, index.space),
    )
    return index


def ivf_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and write a cosine IVF index with 100 inverted lists, and return a summary of each list."""
    index = VectorIndex(
        spark, new_work_dir(spark, "index"), cosine(DIMS, decimals=None)
    )
    indexing.build_ivf_index(read_table(spark, data_dir, "text_vectors"), index)
    return index.describe().withColumn("list_id", col("list_id").cast("int"))


def ivf_search(spark: SparkSession, data_dir: str, probes: int = 20) -> DataFrame:
    """Train an IVF index and find each logged request's 12 nearest vectors in its ``probes`` nearest lists."""
    index = VectorIndex(spark, new_work_dir(spark, "index"), cosine(DIMS))
    indexing.build_ivf_index(read_table(spark, data_dir, "text_vectors"), index)
    requests = with_top_k(
        get_requests_with_embedding(read_table(spark, data_dir, "ask_requests")),
        DEFAULT_TOP_K,
    )
    hits = index.search(requests, probes)
    return hits.select(
        col("question_id").alias("request_id"), "rank", "text_id", "distance"
    )


def ivf_search_given_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search an index built from supplied centroids, probing only the nearest list for each saved question."""
    hits = build_untrained_index(spark, data_dir).search(
        read_saved_questions(spark, data_dir)
    )
    return hits.select("question_id", "rank", "list_id", "text_id", "distance")


def ivf_recall_by_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and scan cost for the saved questions as the number of probed lists increases."""
    vectors = read_table(spark, data_dir, "text_vectors")
    centroids = indexing.first_vectors_as_centroids(vectors, cosine(DIMS))
    return recall_by_probes(read_saved_questions(spark, data_dir), vectors, centroids)


def ivf_refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from supplied centroids for 10 iterations and return each vector's initial and final list."""
    vectors = read_table(spark, data_dir, "text_vectors")
    index = VectorIndex(spark, new_work_dir(spark, "index"), cosine(DIMS))
    initial_centroids = indexing.first_vectors_as_centroids(vectors, index.space)
    indexing.retrain_index(vectors, index, initial_centroids)
    final_assignments = index.lists().select(
        "text_id", "embedding", struct("list_id", "distance").alias("final")
    )
    return assign_lists(final_assignments, initial_centroids).select(
        "text_id", col("list_id").alias("first_list_id"), "final.*"
    )


def compressed_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the vectors to under one byte per dimension, write the codes and search them for the saved questions."""
    vectors = read_table(spark, data_dir, "text_vectors")
    output_dir = new_work_dir(spark, "compressed")
    compress_vectors(vectors, DIMS).write.parquet(output_dir)
    codes = spark.read.schema(COMPRESSED_SCHEMA).parquet(output_dir)
    return compressed_search(
        read_saved_questions(spark, data_dir), codes, vectors, DIMS
    )


def reduce_vector_dims(
    spark: SparkSession, data_dir: str, reduced_dims: int = 32
) -> DataFrame:
    """Fit and save a projection to ``reduced_dims`` dimensions, and write the projected vectors."""
    vectors = read_table(spark, data_dir, "text_vectors")
    return training.reduce_vectors(
        vectors, DIMS, reduced_dims, new_work_dir(spark, "reduced")
    )
