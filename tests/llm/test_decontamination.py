"""Tests for benchmark decontamination, using synthetic benchmark items."""

from itertools import combinations
from random import Random

import pytest

from tablescout.llm import decontamination
from tablescout.llm.decontamination import (
    Overlap,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tablescout.session import create_local_dataframe
from tests.llm.corpora import documents, generate_text, words
from tests.support import collect_sorted_rows


def benchmark(spark, *rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def brute_force_contamination(text, item):
    for shift in range(-len(item), len(text)):
        starts = range(max(0, shift), min(len(text), shift + len(item)) - 12)
        match_starts = [
            start
            for start in starts
            if sum(text[n] != item[n - shift] for n in range(start, start + 13)) <= 2
        ]
        if match_starts:
            yield match_starts[0], len(
                {start + n for start in match_starts for n in range(13)}
            )


@pytest.mark.parametrize("address_bits", [20, 1])
def test_find_leaks_matches_brute_force(
    spark, monkeypatch, many_partitions, address_bits
):
    monkeypatch.setattr(decontamination, "FILTER_ADDRESS_BITS", address_bits)
    rng = Random(7)
    items = [words(length, length) for length in (13, 20, 45)]
    texts = [
        ["x" if n in positions else word for n, word in enumerate(items[0])]
        for positions in combinations(range(13), 2)
    ]
    for n in range(80):
        passage = rng.choice(items)[rng.randrange(6) :][: rng.randrange(8, 45)]
        texts.append(
            words(n % 3, n)
            + ["x" if rng.random() < 0.15 else word for word in passage]
            + words(n % 4, -n)
        )
    expected = [
        (doc_id, item_id, *leak)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for leak in brute_force_contamination(text, item)
    ]
    leaks_df = find_leaks(
        documents(spark, map(" ".join, texts)),
        benchmark(spark, *enumerate(map(" ".join, items))),
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "first_word", "n_words"
    ) == sorted(expected)


def test_short_items_allow_one_substitution_and_too_short_items_are_logged(
    spark, caplog
):
    items = {length: words(length, length) for length in (2, *range(6, 13))}
    texts = []
    expected = []
    for length in range(7, 13):
        for substituted in (
            positions for n in range(3) for positions in combinations(range(length), n)
        ):
            if len(substituted) < 2:
                expected.append((len(texts), length, 1, length))
            texts.append(
                " ".join(
                    [
                        "so",
                        *(
                            "x" if n in substituted else word
                            for n, word in enumerate(items[length])
                        ),
                    ]
                )
            )
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, *((n, " ".join(item)) for n, item in items.items())),
    )
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "first_word", "n_words")
        == expected
    )
    assert "2 benchmark items are too short" in caplog.text


def test_rejects_masks_that_could_miss_a_leak(spark):
    with pytest.raises(ValueError, match="miss"):
        find_leaks(documents(spark, []), benchmark(spark), Overlap(masks=["#######"]))


def test_edge_case_rows(spark):
    item, short_item = words(20, 1), words(9, 2)
    benchmark_df = benchmark(
        spark,
        *[(1, " ".join(item))] * 2,
        (None, " ".join(short_item)),
        (3, None),
        (4, ""),
        (5, "the"),
    )
    reformatted = (
        "“"
        + ",\n".join(word.replace("b", "B").replace("é", "É") for word in item)
        + "”"
    )
    rows = [
        (None, reformatted),
        (1, None),
        (2, ""),
        (3, f"{generate_text(200_000, 3)} {reformatted}"),
    ]
    rows += [(6, " ".join(["x", *short_item[1:8], "x"]))]
    docs = documents(
        spark,
        rows
        + [(4, " ".join(short_item))] * 2
        + [(5, " ".join([*short_item[:8], "x"]))],
    )
    assert collect_sorted_rows(
        flag_contamination(docs, benchmark_df),
        "doc_id",
        "contaminated",
        "n_items",
        "longest_leak",
    ) == [
        (1, False, 0, 0),
        (2, False, 0, 0),
        (3, True, 1, 20),
        *[(4, True, 1, 9)] * 2,
        (5, True, 1, 9),
        (6, False, 0, 0),
        (None, True, 1, 20),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df), "doc_id", "clean"
    ) == [(1, "extra"), (2, "extra"), (6, "extra")]
    assert drop_contaminated(docs, benchmark(spark)).count() == docs.count()
    assert flag_contamination(documents(spark, []), benchmark_df).isEmpty()
