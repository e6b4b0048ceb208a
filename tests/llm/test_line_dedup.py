"""Tests for line-level deduplication."""

from random import Random

import pytest

from tablescout.llm import documents as documents_module
from tablescout.llm import line_dedup
from tablescout.llm.line_dedup import deduplicate_lines, find_duplicate_lines
from tests.llm.corpora import documents, generate_text, uses_python_udf
from tests.support import collect_sorted_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def apply_random_edits(line, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_finds_earliest_match_within_edit_distance(
    spark, monkeypatch, many_partitions, max_edits
):
    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", 4)
    monkeypatch.setattr(documents_module, "MAX_BROADCAST_KEYS", 0)
    rng = Random(max_edits)
    base_lines = ["".join(rng.choices("abcé😀\r", k=length)) for length in range(1, 19)]
    texts = [
        [apply_random_edits(rng.choice(base_lines), rng) for _ in range(6)]
        for _ in range(30)
    ]

    expected, first_seen = [], {}
    for doc_id, lines in enumerate(texts):
        for line_no, line in enumerate(lines):
            if not line.strip():
                continue
            matches = (
                [line]
                if line in first_seen
                else [
                    other
                    for other in first_seen
                    if edit_distance(line, other) <= max_edits
                ]
            )
            if matches:
                expected.append(
                    (
                        doc_id,
                        line_no,
                        *first_seen[matches[0]],
                        edit_distance(line, matches[0]),
                    )
                )
            first_seen.setdefault(line, (doc_id, line_no))
    duplicates_df = find_duplicate_lines(
        documents(spark, map("\n".join, texts)), max_edits
    )
    assert (
        collect_sorted_rows(
            duplicates_df,
            "doc_id",
            "line_no",
            "earlier.doc_id",
            "earlier.line_no",
            "distance",
        )
        == expected
    )
    assert not uses_python_udf(duplicates_df)


def test_removes_only_duplicate_lines(spark):
    rows = [
        (None, "first"),
        (1, "menu\n\nstory\n\nmenu"),
        (2, "menus\nfirst\nnews\n"),
        (3, "story"),
    ]
    rows += [(4, None), (5, ""), (6, "twice"), (6, "twice")]
    assert collect_sorted_rows(
        deduplicate_lines(documents(spark, rows)),
        "doc_id",
        "text",
        "n_equal_lines",
        "n_near_lines",
        "line",
    ) == [
        (1, "menu\n\nstory\n", 1, 0, "extra"),
        (2, "news\n", 1, 1, "extra"),
        (3, "", 1, 0, "extra"),
        (4, None, 0, 0, "extra"),
        (5, "", 0, 0, "extra"),
        *[(6, "twice", 0, 0, "extra")] * 2,
        (None, "first", 0, 0, "extra"),
    ]
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_very_long_lines_are_compared_in_full(spark):
    line = generate_text(20_000, 0)
    texts = [line, line[:-9] + "X" + line[-9:], line[:-20] + "XY" + line[-18:]]
    assert collect_sorted_rows(
        find_duplicate_lines(documents(spark, texts)), "doc_id", "distance"
    ) == [(1, 1)]


def test_finds_earliest_match_within_word_or_character_edit_distance(
    spark, many_partitions
):
    # Generate synthetic lines with random word-level edits.
    rng, lines = Random(3), []
    for _ in range(120):
        length = rng.choice([3, 7, 8, 9, 12])
        line = generate_text(length, length).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(line))
            line[pos : pos + rng.randrange(2)] = rng.choice(
                [[], ["the"], ["then"], ["other"]]
            )
        lines.append(rng.choice([" ", " ", "\t"]).join(line))
    lines = list(dict.fromkeys(lines))

    def is_near_duplicate(a, b):
        if (
            min(len(a.split()), len(b.split())) >= 8
            and edit_distance(a.split(), b.split()) <= 1
        ):
            return True
        return abs(len(a) - len(b)) <= 1 and edit_distance(a, b) <= 1

    earliest_matches = [
        (n, next((m for m in range(n) if is_near_duplicate(line, lines[m])), None))
        for n, line in enumerate(lines)
    ]
    duplicates_df = find_duplicate_lines(documents(spark, lines), min_words=8)
    assert collect_sorted_rows(
        duplicates_df, "doc_id", "earlier.doc_id", "distance"
    ) == [(n, m, 1) for n, m in earliest_matches if m is not None]
    assert not uses_python_udf(duplicates_df)
