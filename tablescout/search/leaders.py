"""Approximate search at near-linear cost, for large numbers of both questions and vectors.

A random sample of the vectors serve as leaders, one per list. Each vector is assigned to its nearest leader,
and each question probes the lists of its nearest leaders (cluster pruning: Chierichetti et al., 2007).
Expected list size is independent of store size. The nearest leaders are found recursively in the same way.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, lit, sort_array, struct

from tablescout.functions.vectors import fingerprint
from tablescout.operators.joins import top_n_per_group, union_all
from tablescout.search.candidates import CandidateFinder
from tablescout.search.clustering import Centroids, is_sampled
from tablescout.session import checkpoint

VECTORS_PER_LEADER = 512
MAX_LEADERS_PER_TASK = 4096


def search_near_leaders(
    finder: CandidateFinder, questions: DataFrame, vectors: DataFrame, probes: int
) -> DataFrame:
    """Return each question's hits from ``probes`` lists. A question may get fewer than ``top_k`` hits, or none."""
    return _search(finder, questions, vectors, _sample_leaders(vectors, 0), probes, 0)


def _sample_leaders(vectors: DataFrame, level: int) -> DataFrame:
    """Hash-sample distinct vectors, always including the one with the lowest id to avoid an empty sample."""
    vectors = vectors.select("text_id", "embedding")
    sampled = vectors.filter(
        is_sampled("embedding", 1 / VECTORS_PER_LEADER, seed=level)
    )
    sampled = union_all(sampled, vectors.orderBy("text_id").limit(1)).withColumn(
        "fingerprint", fingerprint()
    )
    return checkpoint(
        top_n_per_group(sampled, ["fingerprint"], ["text_id"], 1).select(
            "text_id", "embedding"
        )
    )


def _search(
    finder: CandidateFinder,
    questions: DataFrame,
    vectors: DataFrame,
    leaders: DataFrame,
    probes: int,
    level: int,
) -> DataFrame:
    parent_leaders = _sample_leaders(leaders, level + 1)
    # Probing every parent list is an exact search, which needs no shuffle if there are few enough leaders.
    is_exact = (
        parent_leaders.count() <= probes and leaders.count() <= MAX_LEADERS_PER_TASK
    )
    centroids = (
        Centroids.collect(leaders.toDF("list_id", "centroid"), finder.space)
        if is_exact
        else None
    )

    def with_nearest_leaders(df: DataFrame, n_leaders: int) -> DataFrame:
        if is_exact:
            return checkpoint(
                df.withColumn("list_ids", centroids.nearest_lists(n_leaders)["list_id"])
            )
        leader_queries = df.select(
            "question_id", lit(n_leaders).alias("top_k"), "embedding"
        )
        leader_hits = _search(
            CandidateFinder(finder.space),
            leader_queries,
            leaders,
            parent_leaders,
            probes,
            level + 1,
        )
        sorted_ids = sort_array(collect_list(struct("rank", "text_id")))["text_id"]
        return checkpoint(
            df.join(
                leader_hits.groupBy("question_id").agg(sorted_ids.alias("list_ids")),
                "question_id",
            )
        )

    assigned_vectors = with_nearest_leaders(
        vectors.withColumn("question_id", col("text_id")), 1
    )
    lists = assigned_vectors.select(
        *vectors.columns, explode("list_ids").alias("list_id")
    )
    return finder.in_lists(with_nearest_leaders(questions, probes), lists)
