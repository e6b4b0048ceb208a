"""Tests that token counts match the reference tokenizer library."""

from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablescout.llm import token_counts
from tablescout.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import documents, generate_text
from tests.llm.plain import count_reference_tokens, tokenizer_path
from tests.support import collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "é",
    "aaa",
    "!!",
    "12",
    "<|endoftext|>",
]


@cache
def counter(name):
    return TokenCounter(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text(max_size=8) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_token_counts_match_reference_tokenizer(name, texts):
    expected = [count_reference_tokens(name, text) for text in texts]
    assert counter(name).count([text.encode() for text in texts]) == expected


def test_count_tokens_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_BYTES", 100)
    monkeypatch.setattr(token_counts, "BYTES_PER_PORTION", 100)
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 100_001),
        (4, generate_text(100_000, 0)),
        (5, generate_text(5_000, 1).replace(" ", "")),
    ]
    rows += [(6, "<|startoftext|>Hi<|ENDOFTEXT|>")] * 2 + [(None, " ")]
    counts_df = count_tokens(
        documents(spark, rows).withColumnRenamed("note", "n_tokens"),
        tokenizer_path(WORD_BPE),
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, count_reference_tokens(WORD_BPE, text)) for doc_id, text in rows
    ]
    assert count_tokens(documents(spark, []), tokenizer_path(WORD_BPE)).isEmpty()
