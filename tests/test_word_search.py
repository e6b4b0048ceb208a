"""Tests that keyword search matches brute-force scoring of every text, using a synthetic vocabulary."""

import math
from collections import Counter
from random import Random

import pytest

from tablescout.operators import retrieval
from tablescout.schemas import OBJECT_TEXTS
from tablescout.session import create_local_dataframe
from tests.support import collect_sorted_rows, make_text_row


def sample_words(seed):
    """Return a Zipf-distributed sample of words, plus one word that appears in every text."""
    return {
        "all",
        *Random(seed).choices(
            [f"w{n}" for n in range(60)], [1 / (n + 1) for n in range(60)], k=6
        ),
    }


TEXTS = [sample_words(seed) for seed in range(500)]
QUESTIONS = [sample_words(-seed) for seed in range(1000, 1040)] + [
    {"all"},
    {"unknown"},
    set(),
]


def brute_force_word_search(k):
    doc_frequency = Counter(word for text in TEXTS for word in text)
    for question_id, query_words in enumerate(QUESTIONS):
        matched_words = {
            text_id: text & query_words
            for text_id, text in enumerate(TEXTS)
            if text & query_words
        }
        scores = {
            n: round(
                sum(math.log(len(TEXTS) / doc_frequency[word]) for word in words), 6
            )
            for n, words in matched_words.items()
        }
        top_k_ids = sorted(scores, key=lambda text_id: (-scores[text_id], text_id))[:k]
        yield from (
            (question_id, rank, text_id, scores[text_id])
            for rank, text_id in enumerate(top_k_ids, start=1)
        )


@pytest.mark.parametrize(("k", "share_scored"), [(5, 0.3), (50, 0.6), (600, 1)])
def test_keyword_search_prunes_common_word_candidates_without_losing_hits(
    spark, monkeypatch, k, share_scored
):
    score_dfs = []
    original_word_scores = retrieval._word_scores
    monkeypatch.setattr(
        retrieval,
        "_word_scores",
        lambda *args: score_dfs.append(original_word_scores(*args)) or score_dfs[0],
    )
    texts_df = create_local_dataframe(
        spark,
        [make_text_row(n, " ".join(text)) for n, text in enumerate(TEXTS)],
        OBJECT_TEXTS,
    )
    questions_df = create_local_dataframe(
        spark,
        enumerate(map(" ".join, QUESTIONS)),
        "question_id bigint, question string",
    )
    hits_df = retrieval.keyword_search(questions_df, texts_df, k)
    assert collect_sorted_rows(
        hits_df, "question_id", "rank", "text_id", "score"
    ) == list(brute_force_word_search(k))
    assert score_dfs[0].count() < share_scored * len(TEXTS) * len(QUESTIONS)
