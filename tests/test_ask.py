"""Tests for the ask job: reference retrieval, prompt construction and answering. All questions are synthetic."""

import json
from dataclasses import replace

import pytest

from tablescout import schemas
from tablescout.jobs import ask
from tablescout.models.answering import FirstLineAnswerer
from tablescout.models.embedding import (
    HashingEmbedder,
    LengthLimitedEmbedder,
    embed_texts,
)
from tablescout.models.hosted import CallPolicy, HostedAnswerer, TransientModelError
from tablescout.operators.context import render_hits
from tablescout.operators.questions import detect_table_intent, validate_questions
from tablescout.session import create_local_dataframe
from tablescout.sources.store import ConstraintError, Contents, SearchStore
from tablescout.sources.table_set import TableSet
from tests.support import (
    NOON,
    make_describe_rows,
    collect_sorted_rows,
    make_text_row,
    make_vectors_df,
)


@pytest.fixture
def store(spark):
    """Return store contents with column 1, table 2, column 3 and table 4 at increasing distances from the origin."""
    text_rows = [
        make_text_row(text_id, f"d{text_id}", "column" if text_id % 2 else "table")
        for text_id in range(1, 5)
    ]
    vectors_df = make_vectors_df(spark, [[text_id, 0] for text_id in range(1, 5)])
    return Contents(
        create_local_dataframe(spark, text_rows, schemas.OBJECT_TEXTS), vectors_df, 2
    )


@pytest.fixture
def output(spark, tmp_path):
    return TableSet(spark, str(tmp_path))


def requests(spark, *bodies, embedding=(0.0, 0.0)):
    rows = [
        (request_id, NOON, json.dumps(body), embedding)
        for request_id, body in enumerate(bodies, start=1)
    ]
    return create_local_dataframe(spark, rows, schemas.ASK_REQUESTS)


def test_tables_are_ranked_first_only_after_top_k_limit(spark, store, output):
    ask.ask(
        requests(spark, {"question": "q", "top_k": 3}),
        store,
        FirstLineAnswerer(),
        output,
    )
    answer = output.read(ask.ANSWERS).first()
    assert answer.reference_ids == [2, 1, 3]
    assert tuple(answer.references[0]) == (
        "table",
        "bank",
        "core",
        "t",
        "c",
        "int",
        "d2",
    )
    assert answer.answer == "- TABLE: bank.core.t (int) — d2"


def test_model_receives_full_prompt_even_without_references(spark, store, output):
    echo_answerer = HostedAnswerer(lambda prompt: ("", prompt))
    requests_df = requests(
        spark, {"question": "100%s", "top_k": 1}, {"question": "", "top_k": 0}
    )
    ask.ask(requests_df, store, echo_answerer, output, instructions="Be 50% brief.")
    assert collect_sorted_rows(
        output.read(ask.ANSWERS), "request_id", "reference_ids", "answer"
    ) == [
        (
            1,
            [1],
            "Sual: 100%s\nBe 50% brief.\nMetadata:\n- COLUMN: bank.core.t.c (int) — d1\nCavab:",
        ),
        (2, [], "Sual: \nBe 50% brief.\nMetadata:\n\nCavab:"),
    ]


def test_invalid_and_unembedded_requests_are_quarantined_once(spark, store, output):
    requests_df = requests(
        spark, {"question": "q"}, {"question": "q", "top_k": -1}, {}, [], embedding=None
    )
    for _ in range(2):
        ask.ask(requests_df, store, FirstLineAnswerer(), output)
    rejected_rows = collect_sorted_rows(
        output.read(ask.REJECTED_REQUESTS), "request_id", "reject_reason"
    )
    assert rejected_rows == [
        (1, "no_embedding"),
        (2, "bad_top_k"),
        (3, "bad_question"),
        (4, "not_object"),
    ]
    assert output.read(ask.ANSWERS).isEmpty()


@pytest.mark.parametrize("embedding", [[1.0], [1.0, None]])
def test_invalid_embedding_is_rejected_without_failing_job(
    spark, store, output, embedding
):
    ask.ask(
        requests(spark, {"question": "q"}, embedding=embedding),
        store,
        FirstLineAnswerer(),
        output,
    )
    assert collect_sorted_rows(output.read(ask.REJECTED_REQUESTS), "reject_reason") == [
        ("bad_embedding",)
    ]


def test_catalog_to_answers_is_idempotent(spark, tmp_path):
    describe_df = create_local_dataframe(
        spark,
        make_describe_rows("t", [("id", "int", "Açar"), ("x", "int", "-")]),
        schemas.DESCRIBE_ROWS,
    )
    models = HashingEmbedder(), FirstLineAnswerer()
    for _ in range(2):
        answers_df = ask.catalog_to_answers(
            describe_df, requests(spark, {"question": "açar"}), str(tmp_path), *models
        )
    assert collect_sorted_rows(answers_df, "request_id", "reference_ids") == [
        (1, [1, 2])
    ]
    store = SearchStore(spark, str(tmp_path / "store")).contents()
    assert store.texts.count() == 2


@pytest.mark.parametrize(("skip_wordless", "expected"), [(False, [2, 1]), (True, [1])])
def test_single_question_and_batch_return_same_references(
    spark, output, skip_wordless, expected
):
    texts_df = create_local_dataframe(
        spark, [make_text_row(1, "Açar"), make_text_row(2, "-")], schemas.OBJECT_TEXTS
    )
    embedder = HashingEmbedder()
    answerer = FirstLineAnswerer()
    store = Contents(
        texts_df, embed_texts(texts_df, "description", embedder), embedder.dims
    )
    requests_df = requests(spark, {"question": "other words"})
    ask.ask(requests_df, store, answerer, output, embedder, skip_wordless=skip_wordless)
    single_reply = ask.answer_question(
        "other words", store, embedder, answerer, skip_wordless=skip_wordless
    )
    assert (
        single_reply.reference_ids
        == output.read(ask.ANSWERS).first().reference_ids
        == expected
    )


def test_top_k_is_validated_from_raw_json_literal(spark):
    values = ["-0", '"-0"', "0", '0, "other": -0', '-0, "top_k": 0', '0, "top_k": -0']
    bodies_df = create_local_dataframe(
        spark,
        [(f'{{"question": "-0", "top_k": {value}}}',) for value in values],
        "body string",
    )
    assert [row.top_k for row in validate_questions(bodies_df).collect()] == [
        None,
        None,
        0,
        0,
        0,
        None,
    ]


def test_rerun_retries_only_failed_requests(spark, store, output):
    def call_overloaded_model(prompt):
        if "hard" in prompt:
            raise TransientModelError("busy")
        return "first run", "{}"

    requests_df = requests(spark, {"question": "easy"}, {"question": "hard"})
    ask.ask(
        requests_df,
        store,
        HostedAnswerer(call_overloaded_model, CallPolicy(attempts=1)),
        output,
    )
    assert collect_sorted_rows(
        output.read(ask.FAILED_REQUESTS), "request_id", "error"
    ) == [(2, "unavailable: busy")]
    ask.ask(
        requests_df, store, HostedAnswerer(lambda prompt: ("second run", "{}")), output
    )
    assert collect_sorted_rows(output.read(ask.ANSWERS), "request_id", "answer") == [
        (1, "first run"),
        (2, "second run"),
    ]


def test_embedding_model_missing_from_store_raises_without_committing(
    spark, store, output
):
    with pytest.raises(ConstraintError, match="vectors of m, but none of hash-2"):
        ask.ask(
            requests(spark, {"question": "d1"}),
            store,
            FirstLineAnswerer(),
            output,
            HashingEmbedder(2),
        )
    assert output.version == 0


def test_empty_store_returns_no_match_and_failed_question_raises_with_reason(store):
    empty_store = replace(store, vectors=store.vectors.limit(0))
    reply = ask.answer_question(
        "d1", empty_store, HashingEmbedder(2), FirstLineAnswerer()
    )
    assert (reply.references, reply.context, reply.answer) == ([], "", "no match")
    with pytest.raises(ValueError, match="empty text"):
        ask.answer_question(
            "",
            empty_store,
            LengthLimitedEmbedder(HashingEmbedder(2)),
            FirstLineAnswerer(),
        )


def test_renders_null_names_as_none_and_other_object_types_as_columns(spark):
    view_hit_df = create_local_dataframe(
        spark,
        [(1, "view", None, None, None, None, "", "d", None)],
        schemas.OBJECT_TEXTS,
    )
    assert render_hits(view_hit_df).first().line == "- COLUMN: None.None.None.None — d"


def test_table_intent_keywords_match_as_case_insensitive_substrings(spark):
    questions_df = create_local_dataframe(
        spark,
        zip(["CƏDVƏL", "hansi cedvelde", "stable", "sütun", ""]),
        "question string",
    )
    assert [
        row.prefer_tables for row in detect_table_intent(questions_df).collect()
    ] == [True, True, True, False, False]
