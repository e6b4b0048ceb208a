"""Nearest-neighbour joins.

Questions are rows (question_id, top_k, embedding), vectors are rows (text_id, embedding), and hits
are rows (question_id, rank, text_id, distance), ranked from 1 with ties broken by lowest id.
In an exact search, a question with a ``last_id`` matches only vectors with ``text_id <= last_id``.

* Questions within the size limit are broadcast, and the vectors are scanned once: without a shuffle if
  there are few questions, or else repartitioned to bound the number of comparisons per task.
* Otherwise the vectors are clustered into inverted lists. Each distinct question searches its nearest
  list, and then only the lists that could contain a closer neighbour (Lu et al., VLDB 2012).
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablescout.functions.vectors import (
    cosine_similarity,
    euclidean_distance,
    fingerprint,
)
from tablescout.operators.joins import null_safe_join, top_n_per_group, union_all
from tablescout.search.candidates import CandidateFinder, get_kth_hits
from tablescout.search.clustering import Centroids
from tablescout.search.leaders import search_near_leaders
from tablescout.search.shelves import group_rows_by_list
from tablescout.search.space import Space
from tablescout.search.sublists import partition
from tablescout.session import checkpoint, collect_bounded

MAX_BROADCAST_QUESTIONS = 50_000
MAX_BROADCAST_BYTES = 128 << 20
# Above this many questions, scoring a vector costs more than shuffling it.
MAX_QUESTIONS_IN_PLACE = 2_000
PAIRS_PER_TASK = 1 << 33
COPIES_PER_TASK = 1 << 22

_HIT = ("question_id", "rank", "text_id", "distance")


def nearest(
    vectors: DataFrame,
    query_vector: Sequence[float],
    k: int = 12,
    metric: str = "euclidean",
) -> DataFrame:
    """Return the ``k`` vectors nearest to a single query as rows (rank, text_id, distance)."""
    space = Space(len(query_vector), metric)
    query = lit(np.asarray(query_vector, np.float64))
    if space.metric == "cosine":
        distance = 1 - cosine_similarity("embedding", query)
    else:
        distance = euclidean_distance("embedding", query)
    dimension_error = raise_error(f"Every vector must have {space.dims} elements")
    distance = when(size("embedding") == space.dims, distance).otherwise(
        dimension_error
    )

    scored = vectors.select(distance.alias("distance"), "text_id")
    top_hits = scored.orderBy(asc_nulls_last("distance"), "text_id").limit(k).dropna()
    sorted_hits = top_hits.agg(
        sort_array(collect_list(struct("distance", "text_id"))).alias("hits")
    )
    return sorted_hits.select(posexplode("hits")).select(
        (col("pos") + 1).alias("rank"), "col.text_id", "col.distance"
    )


def knn_join(
    questions: DataFrame, vectors: DataFrame, space: Space, per_group: int | None = None
) -> DataFrame:
    """Return the exact ``top_k`` nearest vectors for each question.

    With ``per_group``, vectors and hits have a bigint ``group_id`` column, and each question gets at most
    that many hits per group.
    """
    finder = CandidateFinder(space, per_group)
    questions = _select_active_questions(questions)
    vectors = vectors.select("text_id", "embedding", *finder.group_column)
    if (collected := _collect_if_broadcastable(questions, space)) is not None:
        return finder.in_scan(
            collected, _repartition_by_workload(vectors, len(collected))
        ).select(*_HIT, *finder.group_column)

    def search(distinct_questions: DataFrame) -> DataFrame:
        if (collected := _collect_if_broadcastable(distinct_questions, space)) is None:
            return _search_by_lists(finder, distinct_questions, vectors)
        return finder.in_scan(
            collected, _repartition_by_workload(vectors, len(collected))
        )

    return _search_distinct_embeddings(questions, search).select(
        *_HIT, *finder.group_column
    )


def probing_knn_join(
    questions: DataFrame,
    vectors: DataFrame,
    space: Space,
    probes: int,
    per_group: int | None = None,
) -> DataFrame:
    """Approximate ``knn_join`` by searching only ``probes`` small lists per question, regardless of input size.

    Questions with fewer than ``top_k`` hits fall back to exact search.
    """
    finder = CandidateFinder(space, per_group)
    vectors = vectors.select("text_id", "embedding", *finder.group_column)

    def search(distinct_questions: DataFrame) -> DataFrame:
        approx_hits = checkpoint(
            search_near_leaders(finder, distinct_questions, vectors, probes)
        )
        incomplete = checkpoint(
            distinct_questions.join(
                get_kth_hits(approx_hits), "question_id", "left_anti"
            )
        )
        if incomplete.isEmpty():
            return approx_hits
        exact_hits = knn_join(incomplete, vectors, space, per_group)
        return union_all(
            approx_hits.join(incomplete, "question_id", "left_anti").select(
                *exact_hits.columns
            ),
            checkpoint(exact_hits),
        )

    return _search_distinct_embeddings(
        _select_active_questions(questions), search
    ).select(*_HIT, *finder.group_column)


def ivf_search(
    questions: DataFrame, centroids: Centroids, lists: DataFrame, probes: int = 1
) -> DataFrame:
    """Return each question's ``top_k`` nearest vectors within its ``probes`` nearest lists.

    ``lists`` has columns (list_id, text_id, embedding). Each hit also includes its source ``list_id``.
    """
    if probes < 1:
        raise ValueError("probes must be at least 1")
    finder = CandidateFinder(centroids.space)
    questions = _select_active_questions(questions)
    lists = lists.select(
        "list_id", "text_id", "embedding", col("list_id").alias("group_id")
    )
    if (collected := _collect_if_broadcastable(questions, centroids.space)) is not None:
        routes = centroids.nearest(
            centroids.space.matrix(collected["embedding"]), probes
        )
        questions_by_list = group_rows_by_list(routes.id, routes.question)
        hits = finder.in_scan(
            collected,
            lists.filter(col("list_id").isin(list(questions_by_list))),
            questions_by_list,
        )
    else:
        routed = checkpoint(
            questions.withColumn("list_ids", centroids.nearest_lists(probes)["list_id"])
        )
        hits = finder.in_lists(routed, lists)
    return hits.select(*_HIT, col("group_id").alias("list_id"))


def _select_active_questions(questions: DataFrame) -> DataFrame:
    columns = col("question_id").cast("bigint"), col("top_k").cast("int"), "embedding"
    return questions.filter(col("top_k") > 0).select(
        *columns, *_id_cutoff_columns(questions)
    )


def _id_cutoff_columns(questions: DataFrame) -> list[str]:
    return ["last_id"] if "last_id" in questions.columns else []


def _search_distinct_embeddings(
    questions: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate questions, keeping the largest ``top_k``, then search and join the hits back to all duplicates."""
    dedup_keys = ["fingerprint", *_id_cutoff_columns(questions)]
    questions = checkpoint(questions.withColumn("fingerprint", fingerprint()))
    distinct_questions = checkpoint(
        top_n_per_group(questions, dedup_keys, [desc("top_k"), "question_id"], 1)
    )
    hits = (
        search(_select_active_questions(distinct_questions))
        .withColumnRenamed("question_id", "searched_as")
        .drop("top_k")
    )
    canonical_ids = distinct_questions.select(
        *dedup_keys, col("question_id").alias("searched_as")
    )
    expanded_hits = null_safe_join(
        null_safe_join(questions, canonical_ids, dedup_keys),
        hits,
        ["searched_as"],
        "inner",
    )
    return expanded_hits.filter(col("rank") <= col("top_k"))


def _collect_if_broadcastable(questions: DataFrame, space: Space) -> pa.Table | None:
    return collect_bounded(
        questions, min(MAX_BROADCAST_QUESTIONS, space.rows_in(MAX_BROADCAST_BYTES))
    )


def _repartition_by_workload(vectors: DataFrame, n_questions: int) -> DataFrame:
    """Repartition vectors by comparison count, colocating duplicates so that they are scored only once.

    Spark sizes scan partitions by compressed bytes, so it could assign a million vectors to one task
    regardless of the number of questions.
    """
    if n_questions <= MAX_QUESTIONS_IN_PLACE or not (n_vectors := vectors.count()):
        return vectors
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_partitions = cores * math.ceil(n_questions * n_vectors / PAIRS_PER_TASK / cores)
    salt = pmod(xxhash64("text_id"), math.ceil(n_vectors / COPIES_PER_TASK))
    salted = vectors.withColumn("pile", xxhash64("embedding", salt))
    return (
        salted.repartition(n_partitions, "pile")
        .sortWithinPartitions("pile")
        .drop("pile")
    )


def _search_by_lists(
    finder: CandidateFinder, questions: DataFrame, vectors: DataFrame
) -> DataFrame:
    vectors = checkpoint(
        finder.without_spare_copies(vectors, questions.agg(F.max("top_k")).first()[0])
    )
    partitioning = partition(vectors, finder.space, vectors.count())
    return finder.in_lists(
        checkpoint(partitioning.at_home(questions)),
        partitioning.lists,
        partitioning.in_reach,
    )
