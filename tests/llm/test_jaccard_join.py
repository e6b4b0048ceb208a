"""Tests for near-duplicate detection with the Chosen Path similarity join."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tablescout.llm import chosen_paths, jaccard_join
from tablescout.llm import documents as documents_module
from tablescout.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tablescout.session import create_local_dataframe
from tests.llm.corpora import documents, generate_text, words
from tests.support import collect_sorted_rows


def brute_force_jaccard_clusters(texts):
    shingles = [set(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    cluster_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (n, cluster_ids[n], n_links[n], cluster_ids[n] != n) for n in range(len(texts))
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_links_and_clusters_match_brute_force(
    spark, monkeypatch, many_partitions, crowded
):
    if crowded:
        monkeypatch.setattr(chosen_paths, "SMALL_BUCKET", 12)
        monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 15)
        monkeypatch.setattr(documents_module, "MAX_BROADCAST_KEYS", 0)
    rng = Random(5)
    base_words = words(120, 0)
    chain_words = words(400, 1)

    def make_near_duplicate():
        substituted = rng.sample(range(120), rng.randrange(4))
        return " ".join(
            f"x{rng.random()}" if n in substituted else word
            for n, word in enumerate(base_words)
        )

    texts = [make_near_duplicate() for _ in range(80)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [f"{generate_text(40, 2)} {generate_text(60, 10 + n)}" for n in range(40)]
    rng.shuffle(texts)
    clusters_df = near_duplicates(documents(spark, texts), recall=0.99999)
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "n_links", "is_duplicate"
    ) == brute_force_jaccard_clusters(texts)


@pytest.mark.parametrize("fit_a_task", [True, False])
def test_shared_passage_materializes_levels_only_when_buckets_exceed_task_size(
    spark, monkeypatch, fit_a_task
):
    monkeypatch.setattr(chosen_paths, "SMALL_BUCKET", 4)
    monkeypatch.setattr(
        chosen_paths, "SETS_PER_TASK", 100 if fit_a_task else 16, raising=False
    )
    materialized_names = []
    original_materialize = chosen_paths.materialize
    monkeypatch.setattr(
        chosen_paths,
        "materialize",
        lambda df, name: materialized_names.append(name)
        or original_materialize(df, name),
    )
    texts = [
        f"{generate_text(50, 2)} {generate_text(50, 10 + n // 2)} end{n}"
        for n in range(80)
    ]
    clusters_df = near_duplicates(documents(spark, texts))
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "n_links", "is_duplicate"
    ) == brute_force_jaccard_clusters(texts)
    assert ("level" not in materialized_names) == fit_a_task
    assert materialized_names.count("first-level") <= 2


def test_bucket_split_miss_rate_matches_miss_probability(spark):
    rng, n_pairs = np.random.default_rng(0), 1000
    left_sketches = rng.integers(1 << 30, size=(n_pairs, chosen_paths.SKETCH_TOKENS))
    right_sketches = np.where(
        rng.random(left_sketches.shape) < 0.8, left_sketches, -left_sketches
    )
    rows = [
        (n, n, 1, sketch.tolist())
        for sketches in (left_sketches, right_sketches)
        for n, sketch in enumerate(sketches)
    ]
    nodes_df = create_local_dataframe(
        spark, rows, "path bigint, set_id bigint, weight bigint, sketch array<int>"
    )
    for _ in range(4):
        nodes_df = chosen_paths._split_buckets(nodes_df, 0.8)
    n_colliding_pairs = (
        nodes_df.groupBy("path", "set_id")
        .count()
        .filter("count = 2")
        .select("set_id")
        .distinct()
        .count()
    )
    assert 1 - n_colliding_pairs / n_pairs == pytest.approx(
        chosen_paths.miss_probability(0.8, 4), abs=0.05
    )


@pytest.mark.parametrize("depth", [2, 8, 12])
def test_runs_reach_target_recall_despite_shared_sketches(monkeypatch, depth):
    started_runs = []

    def fake_run(sets, runs, threshold):
        started_runs.extend(runs)
        return [None] * (depth - 1)

    monkeypatch.setattr(chosen_paths, "_run", fake_run)
    monkeypatch.setattr(chosen_paths, "union_all", lambda *leaves: None)
    chosen_paths.build_leaf_buckets(None, 0.8, 0.999)

    sketch_similarity = (
        np.random.default_rng(0).binomial(chosen_paths.SKETCH_TOKENS, 0.8, 10**6)
        / chosen_paths.SKETCH_TOKENS
    )
    miss_prob = 0.0
    for _ in range(depth):
        branch_miss_prob = 1 - sketch_similarity * (1 - miss_prob)
        miss_prob = 0.75 * branch_miss_prob + 0.25 * branch_miss_prob**2
    assert np.mean(miss_prob ** len(set(started_runs))) <= 0.001


def test_rejects_recall_unreachable_with_sketch_size():
    with pytest.raises(ValueError, match="recall"):
        chosen_paths.build_leaf_buckets(None, 0.01, 0.999)


def test_edge_case_rows(spark):
    long_text = generate_text(200_000, 6)
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (4, "a\n b"),
        (6, f"{long_text} end"),
        (None, "d"),
    ]
    docs = documents(spark, rows + [(5, long_text), (7, "c")] * 2)
    assert collect_sorted_rows(
        near_duplicates(docs), "doc_id", "class_id", "n_links", "is_duplicate"
    ) == [
        (1, 1, 0, False),
        (2, 2, 0, False),
        (3, 3, 1, False),
        (4, 3, 1, True),
        *[(5, 5, 2, False)] * 2,
        (6, 5, 2, True),
        *[(7, 7, 1, False)] * 2,
        (None, None, 0, False),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "rank") == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 5, 7, None)
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
