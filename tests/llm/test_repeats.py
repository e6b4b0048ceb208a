"""Tests for exact substring deduplication."""

from collections import Counter, defaultdict
from itertools import count
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablescout.llm import documents as documents_module
from tablescout.llm import repeats
from tablescout.llm.repeats import remove_repeats, find_repeat_groups
from tablescout.llm.suffix_array import (
    RollingHash,
    build_suffix_array,
    find_maximal_repeats,
)
from tablescout.session import get_shared_dir
from tests.llm.corpora import collect_by_doc_id, documents, generate_text, words
from tests.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab", min_size=3, max_size=12).map(str.encode), min_size=1, max_size=4
    )
)
def test_finds_all_maximal_repeats_and_their_occurrences(strings):
    occurrences = defaultdict(list)
    for string_idx, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                occurrences[string[start:end]].append((string_idx, start))

    def is_extendable(repeat, offset):
        adjacent_bytes = {
            strings[i][pos + offset] if 0 <= pos + offset < len(strings[i]) else None
            for i, pos in occurrences[repeat]
        }
        return len(adjacent_bytes) == 1 and None not in adjacent_bytes

    expected = [
        (len(repeat), positions)
        for repeat, positions in occurrences.items()
        if len(positions) > 1
        and not is_extendable(repeat, -1)
        and not is_extendable(repeat, len(repeat))
    ]
    suffix_array = build_suffix_array(strings, [1] * len(strings), 3, RollingHash())
    suffixes = list(zip(suffix_array.strings, suffix_array.offsets))
    actual = [
        (length, sorted(suffixes[start:end]))
        for length, start, end in find_maximal_repeats(suffix_array, 3)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("min_bytes", "crowd"), [(40, 1024), (40, 2), (5, 2)])
def test_removed_bytes_match_brute_force_window_counts(
    spark, monkeypatch, many_partitions, min_bytes, crowd
):
    monkeypatch.setattr(repeats, "EXCERPTS_PER_SHARD", crowd)
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 50)
    monkeypatch.setattr(documents_module, "MAX_BROADCAST_KEYS", crowd)
    rng = Random(min_bytes)
    shared_text = generate_text(300, 0)

    def make_fragment():
        start = rng.randrange(len(shared_text))
        random_suffix = "".join(rng.choices("xyzéè😀", k=rng.randrange(30)))
        common_prefixes = [
            shared_text[start : start + rng.randrange(90)],
            shared_text[:55],
            "ab" * rng.randrange(25),
        ]
        return rng.choice(common_prefixes) + random_suffix

    texts = [
        "".join(make_fragment() for _ in range(rng.randrange(5))).encode()
        for _ in range(60)
    ]
    windows = [
        [text[pos : pos + min_bytes] for pos in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = collect_by_doc_id(
        remove_repeats(documents(spark, map(bytes.decode, texts)), min_bytes)
    )
    for doc_id, text in enumerate(texts):
        removed_positions = {
            pos + k
            for pos, window in enumerate(windows[doc_id])
            if window_counts[window] > 1
            for k in range(min_bytes)
        }
        assert results[doc_id].kept == bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_positions
        )
        assert [span.start for span in results[doc_id].removed] == sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )


def test_repeated_words_match_brute_force_window_counts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "EXCERPTS_PER_SHARD", 2)
    rng = Random(0)
    shared_words = words(80, 0)
    min_words = 8

    def make_fragment():
        start = rng.randrange(len(shared_words))
        common_prefixes = [
            shared_words[start : start + rng.randrange(20)],
            shared_words[:11],
            ["ab"] * rng.randrange(12),
        ]
        return rng.choice(common_prefixes) + words(rng.randrange(4), rng.random())

    tokenized_docs = [
        [word for _ in range(rng.randrange(5)) for word in make_fragment()]
        for _ in range(60)
    ]
    windows = [
        [
            tuple(tokens[pos : pos + min_words])
            for pos in range(len(tokens) - min_words + 1)
        ]
        for tokens in tokenized_docs
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    texts = [rng.choice([" ", "\n", " \t"]).join(tokens) for tokens in tokenized_docs]
    results = collect_by_doc_id(
        remove_repeats(documents(spark, texts), min_words=min_words)
    )
    for doc_id, doc_windows in enumerate(windows):
        repeated_positions = {
            pos + k
            for pos, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for k in range(min_words)
        }
        assert [
            pos
            for start, end in results[doc_id].repeated_words
            for pos in range(start, end)
        ] == sorted(repeated_positions)
        assert len(results[doc_id].repeated_words) == sum(
            pos - 1 not in repeated_positions for pos in repeated_positions
        )


def test_partial_word_code_collisions_do_not_merge_adjacent_repeats(spark):
    def find_colliding_word(code_slice):
        target_bytes = repeats._encode_words(b"between")[code_slice]
        return next(
            f"w{n}"
            for n in count()
            if repeats._encode_words(b"w%d" % n)[code_slice] == target_bytes
        )

    prefix = generate_text(20, 1)
    suffix = generate_text(20, 2)
    texts = [
        f"{prefix} between {suffix}",
        f"{prefix} {find_colliding_word(slice(2))}",
        f"{find_colliding_word(slice(2, 4))} {suffix}",
    ]
    results = collect_by_doc_id(remove_repeats(documents(spark, texts), min_words=20))
    assert results[0].repeated_words == [(0, 20), (21, 41)]


def test_intermediate_tables_are_deleted_after_scan(spark):
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.iterdir())
    result_df = remove_repeats(
        documents(spark, [(None, generate_text(100, 5))] * 2), min_words=51
    )
    assert existing_paths <= set(shared_dir.iterdir())
    assert [
        path.name
        for path in set(shared_dir.iterdir()) - existing_paths
        if "excerpts" in path.name
    ] == []
    assert [(row.kept, row.repeated_words) for row in result_df.collect()] == [
        (b"", [(0, 100)])
    ] * 2


def test_only_excerpts_of_frequent_anchors_are_checked_for_skew(spark, monkeypatch):
    checked_excerpts = []
    original_split = repeats._cut_crowded_buckets

    def split_spy(excerpts_df, *args):
        checked_excerpts.extend(row.bytes for row in excerpts_df.collect())
        return original_split(excerpts_df, *args)

    monkeypatch.setattr(repeats, "EXCERPTS_PER_SHARD", 4)
    monkeypatch.setattr(repeats, "_cut_crowded_buckets", split_spy)
    frequent_text = generate_text(100, 6)
    rare_text = generate_text(100, 7)
    assert (
        collect_sorted_rows(
            remove_repeats(documents(spark, [frequent_text] * 5 + [rare_text] * 4)),
            "kept",
        )
        == [(b"",)] * 9
    )
    assert checked_excerpts and all(
        excerpt in frequent_text.encode() for excerpt in checked_excerpts
    )


def test_repeat_groups_span_excerpts_and_list_all_occurrences(spark):
    long_text = generate_text(500, 1)
    short_text = generate_text(80, 2)
    long_size = len(long_text.encode())
    short_size = len(short_text.encode())
    docs_df = documents(
        spark,
        [
            f"1{long_text}2",
            f"33{long_text}4{short_text}",
            f"{long_text}5",
            f"6{short_text}7",
        ],
    )
    groups_df = find_repeat_groups(docs_df)
    assert collect_sorted_rows(
        groups_df, "length", "n_occurrences", "doc_id", "start"
    ) == [
        (short_size, 2, 1, long_size + 3),
        (short_size, 2, 3, 1),
        (long_size, 3, 0, 1),
        (long_size, 3, 1, 2),
        (long_size, 3, 2, 0),
    ]
    assert groups_df.select("repeat_id").distinct().count() == 2


def test_remove_repeats_handles_edge_case_rows(spark):
    duplicate_text = generate_text(100, 3)
    long_text = generate_text(300_000, 4)
    rows = [(None, "b" * 401), (1, None), (2, ""), (3, "c" * 400), (4, "a" * 200_000)]
    rows += [(5, duplicate_text), (5, duplicate_text), (6, long_text)]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows)), "doc_id", "kept", "size"
    ) == [
        (doc_id, text.encode(), "extra")
        for doc_id, text in [
            (1, ""),
            (2, ""),
            (3, "c" * 400),
            (4, ""),
            (5, ""),
            (5, ""),
            (6, long_text),
            (None, ""),
        ]
    ]
    assert remove_repeats(documents(spark, [])).isEmpty()
