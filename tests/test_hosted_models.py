"""Tests for hosted model calls. No network is used; the URL, API key and responses are fake."""

import io
import json
import math
import urllib.error
import urllib.request
from dataclasses import replace

import numpy as np
import pytest

from tablescout.jobs import reembed
from tablescout.jobs.ask import UNEMBEDDED_QUESTIONS
from tablescout.models import services
from tablescout.models.hosted import (
    CallPolicy,
    HostedEmbedder,
    InputRejectedError,
    TransientModelError,
)
from tablescout.plans.ask import hosted_model_answers, hosted_model_search
from tablescout.plans.ask_sql import ASK_QUESTIONS
from tablescout.plans.ingest import hosted_model_embeddings
from tablescout.search import candidates
from tablescout.session import create_local_dataframe
from tablescout.sources import files
from tablescout.sources.table_set import TableSet
from tests.support import (
    compute_pairwise_distances,
    brute_force_hits,
    read_pandas,
    collect_sorted_rows,
    run_sql,
    make_text_row,
)

NO_WAIT_RETRY_POLICY = CallPolicy(attempts=3, first_wait_seconds=0)
ENDPOINT = services.HttpModel(
    "https://models.example/v1", "example-model", "EXAMPLE_KEY"
)


def make_flaky_call(num_failures):
    failures = iter(range(num_failures))

    def call(inputs):
        if next(failures, None) is not None:
            raise TransientModelError("busy")
        return [text.upper() for text in inputs]

    return call


def test_transient_failures_are_retried_and_then_reported():
    assert NO_WAIT_RETRY_POLICY.apply(make_flaky_call(2), ["a", "b"]) == [
        ("A", None),
        ("B", None),
    ]
    assert (
        NO_WAIT_RETRY_POLICY.apply(make_flaky_call(3), ["a", "b"])
        == [(None, "unavailable: busy")] * 2
    )


def test_rejected_input_does_not_fail_its_batch():
    results = NO_WAIT_RETRY_POLICY.apply(
        lambda texts: services.offline_vectors(texts, 4), ["a", "b", "", "c", "d"]
    )
    assert [error for _, error in results] == [
        None,
        None,
        "refused: empty or too long",
        None,
        None,
    ]


def test_each_distinct_text_is_sent_once_across_multiple_actions(spark):
    sent_count = spark.sparkContext.accumulator(0)

    def fake_embed(texts):
        sent_count.add(len(texts))
        return [
            {"short": [1.0], "odd": [1.0, math.inf]}.get(text, [0.0, 1.0])
            for text in texts
        ]

    texts_df = create_local_dataframe(
        spark, zip(["stock"] * 50 + ["short", "odd"]), "text string"
    )
    embedded_df = HostedEmbedder("m", 2, fake_embed).embed(texts_df, "text")
    assert embedded_df.count() == 52
    assert collect_sorted_rows(embedded_df.distinct()) == [
        ("odd", None, "malformed vector"),
        ("short", None, "malformed vector"),
        ("stock", [0.0, 1.0], None),
    ]
    assert sent_count.value == 3


@pytest.fixture
def respond(monkeypatch):
    """Return a helper that mocks HTTP calls with a JSON response or an exception and records the requests."""
    monkeypatch.setenv("EXAMPLE_KEY", "not-a-real-key")

    def mock_response(response_or_error):
        recorded_requests = []

        def fake_urlopen(request, timeout):
            recorded_requests.append(request)
            if isinstance(response_or_error, Exception):
                raise response_or_error
            return io.BytesIO(json.dumps(response_or_error).encode())

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return recorded_requests

    return mock_response


def test_embed_returns_vectors_in_input_order(respond):
    recorded_requests = respond(
        {"data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]}
    )
    assert ENDPOINT.embed(("a", "ə")) == [[1.0], [2.0]]
    assert json.loads(recorded_requests[0].data) == {
        "model": "example-model",
        "input": ["a", "ə"],
    }
    assert recorded_requests[0].get_header("Authorization") == "Bearer not-a-real-key"


def test_answer_concatenates_response_text_parts(respond):
    parts = [
        {"type": "output_text", "text": "bank."},
        {"type": "refusal"},
        {"type": "output_text", "text": "gold"},
    ]
    respond({"output": [{"type": "reasoning"}, {"content": parts}]})
    assert ENDPOINT.answer("prompt")[0] == "bank.gold"
    respond({"status": "incomplete"})
    assert ENDPOINT.answer("prompt") == ("", '{"status": "incomplete"}')


@pytest.mark.parametrize(
    ("status", "error"),
    [
        (400, InputRejectedError),
        (429, TransientModelError),
        (503, TransientModelError),
        (401, urllib.error.HTTPError),
    ],
)
def test_http_errors_are_classified_by_status_code(respond, status, error):
    respond(urllib.error.HTTPError(ENDPOINT.url, status, "failed", {}, None))
    with pytest.raises(error):
        ENDPOINT.answer("prompt")


def test_timeout_raises_transient_error(respond):
    respond(TimeoutError("timed out"))
    with pytest.raises(TransientModelError):
        ENDPOINT.embed(["a"])


def test_offline_fallback_is_used_only_when_allowed_and_no_endpoint_is_configured(
    spark, configure
):
    with pytest.raises(RuntimeError, match="spark.tablescout.embedding.url"):
        services.hosted_embedder(spark)
    configure(
        {
            "spark.tablescout.embedding.url": ENDPOINT.url,
            "spark.tablescout.embedding.model": ENDPOINT.model,
        }
    )
    assert services.hosted_embedder(spark, allow_offline=True).model == ENDPOINT.model


def test_dry_run_embeds_every_accepted_description(spark, awkward_dir):
    texts_pdf = read_pandas(awkward_dir, "object_texts").dropna(subset="description")
    assert collect_sorted_rows(
        hosted_model_embeddings(spark, awkward_dir), "text_id", "model", "dims", "error"
    ) == [
        (
            (text_id, "offline-3072", 3072, None)
            if description
            else (text_id, None, None, "refused: empty or too long")
        )
        for text_id, description in zip(texts_pdf.text_id, texts_pdf.description)
    ]


def test_dry_run_answers_every_valid_question_from_its_references(spark, awkward_dir):
    answers = {
        row.request_id: row.answer
        for row in hosted_model_answers(spark, awkward_dir).collect()
    }
    expected = run_sql(awkward_dir, ASK_QUESTIONS).to_pylist()
    assert len(answers) == len(expected)
    for row in expected:
        expected_suffix = (
            row["context"].split()[2] if row["reference_ids"] else "tapılmadı"
        )
        assert answers[row["request_id"]].endswith(f"{expected_suffix}.")


@pytest.mark.parametrize(
    ("query", "factory"),
    [
        (hosted_model_embeddings, "hosted_embedder"),
        (hosted_model_answers, "hosted_answerer"),
    ],
)
def test_interrupted_query_resumes_without_resending_inputs(
    spark, awkward_dir, tmp_path, monkeypatch, query, factory
):
    processed_count, transient_error_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    model = getattr(services, factory)(spark, allow_offline=True)
    flaky_call = model.call

    def counting_call(model_input):
        try:
            response = flaky_call(model_input)
        except TransientModelError:
            transient_error_count.add(1)
            raise
        processed_count.add(1 if isinstance(model_input, str) else len(model_input))
        return response

    step_size_overrides = (
        {"prompts_per_step": 3} if factory == "hosted_answerer" else {}
    )
    monkeypatch.setattr(reembed, "HOSTED_TEXTS_PER_STEP", 6)
    monkeypatch.setattr(
        f"{query.__module__}.{factory}",
        lambda *_, **__: replace(model, call=counting_call, **step_size_overrides),
    )
    expected = collect_sorted_rows(query(spark, awkward_dir))
    inputs_per_run = processed_count.value
    assert transient_error_count.value > 0 and not any(
        "busy" in (row[-1] or "") for row in expected
    )

    def write_then_interrupt(*args, original_write_text=files.write_text):
        original_write_text(*args)
        if processed_count.value > inputs_per_run:
            raise KeyboardInterrupt

    with monkeypatch.context() as scoped_patch, pytest.raises(KeyboardInterrupt):
        scoped_patch.setattr(files, "write_text", write_then_interrupt)
        query(spark, awkward_dir, str(tmp_path))
    assert inputs_per_run < processed_count.value < 2 * inputs_per_run
    assert collect_sorted_rows(query(spark, awkward_dir, str(tmp_path))) == expected
    assert processed_count.value == 2 * inputs_per_run


def test_questions_are_embedded_and_searched_at_full_dimensionality(
    spark, awkward_dir, tmp_path
):
    texts_pdf, questions_pdf = (
        read_pandas(awkward_dir, name) for name in ("object_texts", "saved_questions")
    )
    texts_pdf, valid_questions_pdf = (
        texts_pdf[texts_pdf.description.fillna("") != ""],
        questions_pdf[questions_pdf.question != ""],
    )
    vectors = (
        services.offline_vectors(list(column), 3072)
        for column in (valid_questions_pdf.question, texts_pdf.description)
    )
    limits = valid_questions_pdf.top_k.fillna(12).map(int)
    hits = brute_force_hits(
        compute_pairwise_distances(*vectors, decimals=6),
        np.array(texts_pdf.text_id),
        limits,
    )
    expected = sorted(
        (valid_questions_pdf.question_id.iloc[row_index], *hit)
        for row_index, *hit in hits
    )
    assert (
        collect_sorted_rows(
            hosted_model_search(spark, awkward_dir, str(tmp_path)),
            "question_id",
            "rank",
            "text_id",
        )
        == expected
    )
    unembedded_df = TableSet(spark, str(tmp_path / "questions")).read(
        UNEMBEDDED_QUESTIONS
    )
    assert unembedded_df.count() == len(questions_pdf) - len(valid_questions_pdf)


def test_search_batch_size_is_bounded_for_high_dimensional_vectors(
    spark, result_of, monkeypatch
):
    searched_row_count, oversized_batch_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    original_search = candidates._search

    def record_batch(batch):
        searched_row_count.add(len(batch))
        oversized_batch_count.add(int(batch.nbytes > 5 << 20))
        return batch

    def search_spy(space, per_group, batches, *questions):
        return original_search(space, per_group, map(record_batch, batches), *questions)

    monkeypatch.setattr(candidates, "_search", search_spy)
    text_rows = [
        make_text_row(-2, None),
        make_text_row(-1, ""),
        *(make_text_row(n, f"text {n % 500}") for n in range(1000)),
    ]
    question_rows = [(1, "text 7", 2), (2, "text 7", 1), (3, "", 2), (4, "text 8", 0)]
    hits = result_of(
        hosted_model_search,
        object_texts=text_rows,
        saved_questions=[(*row, [0.0], None) for row in question_rows],
    )
    assert [hit[:4] for hit in hits] == [
        (1, 1, 7, 0.0),
        (1, 2, 507, 0.0),
        (2, 1, 7, 0.0),
    ]
    assert (searched_row_count.value, oversized_batch_count.value) == (1000, 0)
