"""Test each k-NN search strategy against a brute-force baseline."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException
from pyspark.sql import GroupedData
from pyspark.sql.functions import avg, col, lit, pmod, size, spark_partition_id

from tablescout.plans import search
from tablescout.search import candidates, knn, leaders, partitioning, sublists, tiles
from tablescout.search.clustering import assign_lists, k_means
from tablescout.search.shortlists import Hits, TopKAccumulator
from tablescout.search.space import cosine, euclidean
from tests.support import (
    compute_pairwise_distances,
    brute_force_hits,
    make_clustered_vectors,
    get_executed_plan,
    make_questions_df,
    read_pandas,
    collect_sorted_rows,
    make_vectors_df,
)

HIT_COLUMNS = ("question_id", "rank", "text_id")
VECTORS = make_clustered_vectors(400)
QUESTIONS = make_clustered_vectors(60, seed=1)
IDS = np.random.default_rng(2).permutation(400) - 100
LIMITS = np.resize([12, 1, 0, 5, 150, -1, 999_999_999], 60)


def small_matrix_strategy(max_rows):
    # Sample from a small set of values so duplicate vectors and distance ties are common.
    shapes = st.tuples(st.integers(1, max_rows), st.just(3))
    return arrays(np.float32, shapes, elements=st.sampled_from([-2, -1, 0, 1, 3]))


@settings(max_examples=200, deadline=None, database=None)
@given(
    questions=small_matrix_strategy(8),
    vectors=small_matrix_strategy(60),
    scale=st.sampled_from([1.0, 2.0**-100, 2.0**100]),
    per_group=st.sampled_from([None, 1, 2]),
    seed=st.integers(0, 1000),
)
def test_top_k_is_independent_of_batch_boundaries(
    questions, vectors, scale, per_group, seed
):
    rng = np.random.default_rng(seed)
    questions = questions * np.float32(scale)
    vectors = vectors * np.float32(scale)
    ids = rng.permutation(len(vectors))
    groups = rng.integers(4, size=len(vectors))
    limits = rng.integers(1, 12, size=len(questions))
    accumulator = TopKAccumulator(euclidean(3), questions, limits, per_group)
    for batch in np.array_split(np.arange(len(vectors)), rng.integers(1, 5)):
        accumulator.add(vectors[batch], ids[batch], groups[batch])
    hits = Hits.join(accumulator.drain())
    hits = hits.take(np.argsort(hits.question, kind="stable"))
    expected = brute_force_hits(
        compute_pairwise_distances(questions, vectors), ids, limits, groups, per_group
    )
    assert list(zip(hits.question, hits.id)) == [
        (question, text_id) for question, _, text_id in expected
    ]


def test_ranking_is_exact_for_differences_below_prefilter_precision():
    rng = np.random.default_rng(0)
    vectors = (1000 + 1e-3 * rng.normal(size=(500, 16))).astype(np.float32)
    accumulator = TopKAccumulator(euclidean(16), vectors[:5], np.full(5, 7))
    accumulator.add(vectors, np.arange(500))
    expected = brute_force_hits(
        compute_pairwise_distances(vectors[:5], vectors), np.arange(500), [7] * 5
    )
    assert Hits.join(accumulator.drain()).id.tolist() == [
        text_id for *_, text_id in expected
    ]


def test_accumulator_skips_vectors_that_lose_tie_break(monkeypatch):
    vectors = np.eye(40, dtype=np.float32)
    accumulator = TopKAccumulator(
        euclidean(40), np.zeros((1, 40), np.float32), np.array([2])
    )
    accumulator.add(vectors[:2], np.array([1, 2]))
    joined_hits, original_join = [], Hits.join
    monkeypatch.setattr(
        Hits,
        "join",
        lambda parts: joined_hits.append(original_join(parts)) or joined_hits[-1],
    )
    accumulator.add(vectors[2:], np.array([0, *range(3, 40)]))
    assert max(len(hits.id) for hits in joined_hits) == 3
    assert original_join(accumulator.drain()).id.tolist() == [0, 1]


@pytest.fixture(params=["broadcast", "distinct questions broadcast", "tiled"])
def strategy(request, monkeypatch, many_partitions):
    broadcast_thresholds = {
        "broadcast": 1000,
        "distinct questions broadcast": 40,
        "tiled": 2,
    }
    monkeypatch.setattr(
        knn, "MAX_BROADCAST_QUESTIONS", broadcast_thresholds[request.param]
    )
    monkeypatch.setattr(partitioning, "ROWS_PER_LIST", 40)
    monkeypatch.setattr(leaders, "VECTORS_PER_LEADER", 40)
    monkeypatch.setattr(tiles, "TILE_BYTES", 0)
    monkeypatch.setattr(tiles, "MIN_TILE_ROWS", 16)


@pytest.mark.usefixtures("strategy")
class TestStrategies:
    @pytest.mark.parametrize(
        "space", [euclidean(8), cosine(8), cosine(8, decimals=2)], ids=repr
    )
    def test_knn_join_is_exact(self, spark, space):
        hits_df = knn.knn_join(
            make_questions_df(spark, QUESTIONS, LIMITS),
            make_vectors_df(spark, VECTORS, IDS),
            space,
        )
        actual = collect_sorted_rows(hits_df)
        distances = compute_pairwise_distances(
            QUESTIONS, VECTORS, space.metric, space.decimals
        )
        assert [row[:3] for row in actual] == brute_force_hits(distances, IDS, LIMITS)
        index_by_id = {text_id: index for index, text_id in enumerate(IDS)}
        expected = [
            distances[question, index_by_id[text_id]]
            for question, _, text_id, _ in actual
        ]
        assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-12)

    def test_knn_join_respects_per_group_limit(self, spark):
        vectors_df = make_vectors_df(spark, VECTORS, IDS).withColumn(
            "group_id", pmod("text_id", 5)
        )
        hits_df = knn.knn_join(
            make_questions_df(spark, QUESTIONS, LIMITS),
            vectors_df,
            euclidean(8),
            per_group=2,
        )
        assert collect_sorted_rows(hits_df, *HIT_COLUMNS) == brute_force_hits(
            compute_pairwise_distances(QUESTIONS, VECTORS), IDS, LIMITS, IDS % 5, 2
        )

    def test_knn_join_excludes_ids_above_last_id(self, spark):
        questions_df = make_questions_df(spark, QUESTIONS, LIMITS).withColumn(
            "last_id", col("question_id") % 5 * 90 - 110
        )
        distances = compute_pairwise_distances(QUESTIONS, VECTORS)
        distances[IDS > np.arange(60)[:, None] % 5 * 90 - 110] = np.inf
        expected = brute_force_hits(
            distances, IDS, np.minimum(LIMITS, np.isfinite(distances).sum(axis=1))
        )
        assert (
            collect_sorted_rows(
                knn.knn_join(
                    questions_df, make_vectors_df(spark, VECTORS, IDS), euclidean(8)
                ),
                *HIT_COLUMNS,
            )
            == expected
        )

    def test_probing_returns_full_top_k_with_high_recall(self, spark):
        questions_df = make_questions_df(spark, QUESTIONS, LIMITS)
        hits_df = knn.probing_knn_join(
            questions_df, make_vectors_df(spark, VECTORS, IDS), euclidean(8), probes=2
        )
        actual = collect_sorted_rows(hits_df, *HIT_COLUMNS)
        expected = brute_force_hits(
            compute_pairwise_distances(QUESTIONS, VECTORS), IDS, LIMITS
        )
        assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
        assert len(set(actual) & set(expected)) > 0.9 * len(expected)

    def test_ivf_search_is_exact_when_probing_all_lists(self, spark):
        vectors_df = make_vectors_df(spark, VECTORS, IDS)
        centroids = k_means(vectors_df, "text_id", 9, cosine(8), passes=1).means
        ivf_lists = assign_lists(vectors_df, centroids)
        hits_df = knn.ivf_search(
            make_questions_df(spark, QUESTIONS, LIMITS), centroids, ivf_lists, probes=9
        )
        assert collect_sorted_rows(hits_df, *HIT_COLUMNS) == brute_force_hits(
            compute_pairwise_distances(QUESTIONS, VECTORS, "cosine", 6), IDS, LIMITS
        )

    def test_empty_input_returns_no_hits(self, spark):
        questions_df = make_questions_df(spark, QUESTIONS, LIMITS)
        vectors_df = make_vectors_df(spark, VECTORS)
        assert knn.knn_join(questions_df, vectors_df.limit(0), euclidean(8)).isEmpty()
        assert knn.knn_join(questions_df.limit(0), vectors_df, euclidean(8)).isEmpty()


def test_leaders_are_searched_hierarchically_above_task_limit(spark, monkeypatch):
    monkeypatch.setattr(knn, "MAX_BROADCAST_QUESTIONS", 20)
    monkeypatch.setattr(leaders, "VECTORS_PER_LEADER", 12)
    monkeypatch.setattr(leaders, "MAX_LEADERS_PER_TASK", 40)
    vectors = make_clustered_vectors(3000)
    questions_df = make_questions_df(spark, QUESTIONS, [3] * 60)
    hits_df = knn.probing_knn_join(
        questions_df,
        make_vectors_df(spark, vectors, range(3000)),
        euclidean(8),
        probes=8,
    )
    actual = collect_sorted_rows(hits_df, *HIT_COLUMNS)
    expected = brute_force_hits(
        compute_pairwise_distances(QUESTIONS, vectors), np.arange(3000), [3] * 60
    )
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert len(set(actual) & set(expected)) > 0.9 * len(expected)


def test_knn_join_is_exact_when_hit_buffer_flushes_early(spark, monkeypatch, configure):
    monkeypatch.setattr(candidates, "MAX_HITS_HELD", 10)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    hits_df = knn.knn_join(
        make_questions_df(spark, QUESTIONS, LIMITS),
        make_vectors_df(spark, VECTORS, IDS),
        euclidean(8),
    )
    assert collect_sorted_rows(hits_df, *HIT_COLUMNS) == brute_force_hits(
        compute_pairwise_distances(QUESTIONS, VECTORS), IDS, LIMITS
    )


@pytest.mark.parametrize("per_group", [None, 50])
def test_ranking_uses_range_partitioning_for_huge_top_k_and_two_stages_otherwise(
    spark, monkeypatch, many_partitions, per_group
):
    for name, value in {
        "ORDINARY_TOP_K": 5,
        "MAX_TOP_K_PER_TASK": 20,
        "BYTES_PER_MERGE": 1000,
    }.items():
        monkeypatch.setattr(candidates, name, value)
    numbered_dfs = []
    original_assign_ids = candidates.assign_ids
    monkeypatch.setattr(
        candidates,
        "assign_ids",
        lambda *args, **kwargs: numbered_dfs.append(
            original_assign_ids(*args, **kwargs)
        )
        or numbered_dfs[0],
    )
    limits = [12, 5, 999_999_999]
    vectors_df = make_vectors_df(spark, VECTORS, IDS).withColumn(
        "group_id", pmod("text_id", 5)
    )
    hits_df = knn.knn_join(
        make_questions_df(spark, QUESTIONS, limits), vectors_df, euclidean(8), per_group
    )
    assert collect_sorted_rows(hits_df, *HIT_COLUMNS) == brute_force_hits(
        compute_pairwise_distances(QUESTIONS, VECTORS), IDS, limits, IDS % 5, per_group
    )
    assert "way#" in get_executed_plan(hits_df)
    assert numbered_dfs[0].select(spark_partition_id()).distinct().count() == 7


@pytest.mark.parametrize("top_k", [3, 12])
def test_duplicate_vectors_beyond_top_k_are_pruned_before_tiling(
    spark, monkeypatch, top_k
):
    monkeypatch.setattr(knn, "MAX_BROADCAST_QUESTIONS", 2)
    monkeypatch.setattr(candidates, "ORDINARY_TOP_K", 5)
    vectors_df = make_vectors_df(spark, VECTORS, IDS)
    pruned_df = candidates.CandidateFinder(euclidean(8)).without_spare_copies(
        vectors_df, top_k
    )
    assert pruned_df.count() == len(np.unique(VECTORS, axis=0)) - 1 + top_k
    hits_df = knn.knn_join(
        make_questions_df(spark, QUESTIONS, [top_k] * 60), vectors_df, euclidean(8)
    )
    assert collect_sorted_rows(hits_df, *HIT_COLUMNS) == brute_force_hits(
        compute_pairwise_distances(QUESTIONS, VECTORS), IDS, [top_k] * 60
    )


@pytest.mark.parametrize("space", [euclidean(8), cosine(8)], ids=repr)
def test_two_level_partitioning_prunes_lists_and_stays_exact(spark, monkeypatch, space):
    monkeypatch.setattr(knn, "MAX_BROADCAST_QUESTIONS", 2)
    monkeypatch.setattr(partitioning, "ROWS_PER_LIST", 10)
    monkeypatch.setattr(partitioning, "LISTS_PER_LEVEL", 2)
    questions_df = make_questions_df(spark, QUESTIONS, LIMITS)
    vectors_df = make_vectors_df(spark, VECTORS, IDS)
    distances = compute_pairwise_distances(
        QUESTIONS, VECTORS, space.metric, space.decimals
    )
    assert collect_sorted_rows(
        knn.knn_join(questions_df, vectors_df, space), *HIT_COLUMNS
    ) == brute_force_hits(distances, IDS, LIMITS)

    two_level_index = sublists.partition(vectors_df, space, len(VECTORS))
    n_lists = two_level_index.lists.select("list_id").distinct().count()
    avg_lists_probed = (
        two_level_index.in_reach(questions_df.withColumn("within", lit(0.01)))
        .agg(avg(size("list_ids")))
        .first()[0]
    )
    assert n_lists > 20 and avg_lists_probed < n_lists / 4


def test_single_vector_partition_is_repartitioned_for_many_questions(
    spark, monkeypatch
):
    scanned_dfs = []
    original_in_scan = candidates.CandidateFinder.in_scan
    monkeypatch.setattr(
        candidates.CandidateFinder,
        "in_scan",
        lambda *args: scanned_dfs.append(args[2]) or original_in_scan(*args),
    )
    monkeypatch.setattr(knn, "PAIRS_PER_TASK", 125_000, raising=False)
    questions = make_clustered_vectors(2500, seed=3)
    limits = [2] * 2500
    vectors_df = make_vectors_df(spark, VECTORS, IDS).coalesce(1)
    hits_df = knn.knn_join(
        make_questions_df(spark, questions, limits), vectors_df, euclidean(8)
    )
    assert collect_sorted_rows(hits_df, *HIT_COLUMNS) == brute_force_hits(
        compute_pairwise_distances(questions, VECTORS), IDS, limits
    )
    assignments = {
        (partition_id, tuple(vector))
        for partition_id, vector in collect_sorted_rows(
            scanned_dfs[0], spark_partition_id(), "embedding"
        )
    }
    assert len({partition_id for partition_id, _ in assignments}) == 8
    assert len(assignments) == len(np.unique(VECTORS, axis=0))


def test_question_probing_all_lists_is_not_replicated_per_list(spark, monkeypatch):
    monkeypatch.setattr(knn, "MAX_BROADCAST_QUESTIONS", 2)
    monkeypatch.setattr(partitioning, "ROWS_PER_LIST", 20)
    tile_count_dfs = []
    original_cogroup = GroupedData.cogroup
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda left, right: tile_count_dfs.append(left.count())
        or original_cogroup(left, right),
    )
    questions_df = make_questions_df(spark, QUESTIONS, [400] * 10).withColumn(
        "last_id", 250 - col("question_id") * 30
    )
    hits_df = knn.knn_join(
        questions_df, make_vectors_df(spark, VECTORS, IDS), euclidean(8)
    )
    distances = compute_pairwise_distances(QUESTIONS[:10], VECTORS)
    distances[IDS > 250 - np.arange(10)[:, None] * 30] = np.inf
    assert collect_sorted_rows(hits_df, *HIT_COLUMNS) == brute_force_hits(
        distances, IDS, np.isfinite(distances).sum(axis=1)
    )
    n_shuffled = sum(
        count
        for counts_df in tile_count_dfs
        for (count,) in collect_sorted_rows(counts_df, "count")
    )
    assert n_shuffled <= 10 * (1 + spark.sparkContext.defaultParallelism)


def test_euclidean_and_cosine_rankings_can_differ(spark):
    vectors_df = make_vectors_df(spark, [[10, 0], [0, 1], [0, 0]])
    assert collect_sorted_rows(
        knn.nearest(vectors_df, [1, 0], k=2), "rank", "text_id"
    ) == [(1, 3), (2, 2)]
    assert collect_sorted_rows(
        knn.nearest(vectors_df, [1, 0], k=3, metric="cosine"), "rank", "text_id"
    ) == [(1, 1), (2, 2)]


def test_dimension_mismatch_raises(spark):
    vectors_df = make_vectors_df(spark, [[1, 0], [1, 0, 0]])
    with pytest.raises(PySparkException, match="must have 2 elements"):
        knn.nearest(vectors_df, [1, 0]).collect()
    with pytest.raises(PySparkException, match="must have 2 elements"):
        knn.knn_join(
            make_questions_df(spark, [[1, 0]], [1]), vectors_df, euclidean(2)
        ).collect()


def test_plans_push_down_top_k_and_avoid_shuffling_vectors(spark):
    vectors_df = make_vectors_df(spark, VECTORS)
    assert "TakeOrderedAndProject" in get_executed_plan(
        knn.nearest(vectors_df, QUESTIONS[0])
    )
    plan = get_executed_plan(
        knn.knn_join(
            make_questions_df(spark, QUESTIONS, [12] * 60), vectors_df, euclidean(8)
        )
    )
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange") == 1


def test_small_top_k_is_limited_before_shuffle_when_mixed_with_large_top_k(
    spark, large_data_dir
):
    assert (
        read_pandas(large_data_dir, "saved_questions").top_k.max()
        > candidates.ORDINARY_TOP_K
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(search.knn_join(spark, large_data_dir)),
    )
