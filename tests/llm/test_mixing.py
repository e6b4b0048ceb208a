"""Tests for mixing sources according to target weights."""

from collections import Counter
from random import Random

import pytest

from tablescout.llm import mixing
from tablescout.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
)
from tablescout.session import create_local_dataframe
from tests.llm.corpora import documents, uses_python_udf
from tests.support import get_executed_plan, collect_sorted_rows


def make_weights_df(spark, **weights):
    return create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 30, "c": 60, "d": 100}
    docs = documents(spark, ["w " * size for size in sizes.values()], list(sizes))
    # With a 300-word budget, source a is capped immediately; b exceeds its cap only after a's excess is redistributed.
    mixed_df = mix_sources(docs, make_weights_df(spark, a=7, b=1, c=1, d=1))
    assert collect_sorted_rows(mixed_df, "source", "target", "copies") == [
        ("a", 20, 2),
        ("b", 60, 2),
        ("c", 110, 2),
        ("d", 110, 1),
    ]


def test_mixes_meet_targets_and_are_nested_across_budgets(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng = Random(3)
    sources = rng.choices(["hot", "b", "c"], [4, 1, 1], k=1500)
    docs = documents(spark, ["w " * rng.randrange(1, 41) for _ in sources], sources)
    mixed_df = mix_sources(
        docs, make_weights_df(spark, hot=3, b=1, c=2), budgets=(0.3, 0.5, 1.5)
    )
    assert not uses_python_udf(mixed_df) and "Sort " not in get_executed_plan(mixed_df)

    sampled_words, copies_by_doc = Counter(), {}
    for row in mixed_df.orderBy("budget").collect():
        sampled_words[row.budget, row.source, row.target] += row.size * row.copies
        copies_by_doc.setdefault(row.doc_id, []).append(row.copies)
    assert all(
        abs(n_words - target) <= 20 for (_, _, target), n_words in sampled_words.items()
    )
    assert all(
        counts == sorted(counts) and counts[-1] <= 2
        for counts in copies_by_doc.values()
    )

    monkeypatch.undo()
    rerun_df = mix_sources(docs.repartition(3), make_weights_df(spark, hot=3, b=1, c=2))
    assert collect_sorted_rows(rerun_df, "doc_id", "copies") == sorted(
        (doc_id, counts[-1]) for doc_id, counts in copies_by_doc.items()
    )


def test_round_robin_weights_follow_code_point_order(spark, many_partitions):
    sources = ["B", "a", "src10", "src2", "é", "￮", "😀", None]
    weights_df = assign_round_robin_weights(
        documents(spark, ["w"] * 16, 2 * sources[::-1]), (3, 1, 2)
    )
    assert collect_sorted_rows(weights_df) == list(zip(sources, [3, 1, 2] * 3))


def test_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (1, "c"),
        (1, "c"),
        (2, None),
        (3, ""),
        (4, "unweighted source"),
    ]
    docs = documents(spark, rows, [None, None, None, None, "empty", "other"])
    weights_df = create_local_dataframe(
        spark, [(None, 1.0), ("empty", 1.0)], "source string, weight double"
    )
    mixed_df = mix_sources(docs, weights_df)
    assert collect_sorted_rows(
        mixed_df, "doc_id", "size", "source_size", "target", "copies", "plan"
    ) == [
        *[(1, 1, 4, pytest.approx(8), 2, "extra")] * 2,
        (2, 0, 4, pytest.approx(8), 0, "extra"),
        (3, 0, 0, 0, 0, "extra"),
        (4, 2, 2, 0, 0, "extra"),
        (None, 2, 4, pytest.approx(8), 2, "extra"),
    ]
    assert collect_sorted_rows(explode_copies(mixed_df), "doc_id", "epoch") == [
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
        (None, 0),
        (None, 1),
    ]
    empty_df = documents(spark, [])
    assert mix_sources(empty_df, assign_round_robin_weights(empty_df, [1])).isEmpty()
