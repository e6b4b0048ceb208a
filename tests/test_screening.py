"""Test that rejected rows are written separately with a reject reason. The malformed bodies are synthetic."""

from tablescout.jobs import screening
from tablescout.session import create_local_dataframe
from tests.support import (
    item,
    make_payload,
    make_requests_df,
    collect_sorted_rows,
    make_vectors_df,
)


def test_accepted_items_rejected_items_and_malformed_bodies_are_written_separately(
    spark, tmp_path
):
    requests_df = make_requests_df(
        spark, [make_payload(item()), make_payload(item(), 5), "not json"]
    )
    screening.validate_and_quarantine_payloads(requests_df, str(tmp_path / "out"))
    rows_by_output = {
        name: collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out" / name)),
            "payload_id",
            "reject_reason",
        )
        for name in ("accepted", "refused", "quarantine")
    }
    assert rows_by_output == {
        "accepted": [(1, None)],
        "refused": [(2, "bad_sibling"), (2, "not_object")],
        "quarantine": [(3, "not_object")],
    }


def test_malformed_question_is_quarantined_once_with_raw_body(spark, tmp_path):
    requests_df = create_local_dataframe(
        spark,
        [(1, '{"question": ""}'), (2, "{}"), (2, "{}")],
        "request_id bigint, body string",
    )
    screening.validate_and_quarantine_questions(requests_df, str(tmp_path / "out"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (2, "{}", "bad_question")
    ]


def test_invalid_embedding_result_is_quarantined_with_all_columns(spark, tmp_path):
    screening.validate_and_quarantine_results(
        make_vectors_df(spark, [[0, 0], [1]]), 2, str(tmp_path / "out")
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (2, "m", 1, [1.0], "wrong_length")
    ]
