"""Tests for PII detection and sanitization. All names, addresses, numbers and keys are fictional."""

import math
from random import Random

import pytest

from tablescout.llm import pii
from tablescout.llm.identifiers import Detector
from tablescout.llm.pii import SanitizationPolicy, disclosing_terms, sanitize
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    uses_python_udf,
)
from tests.llm.plain import DETECTORS, find_pii_spans
from tests.support import collect_sorted_rows


def test_identifier_spans_match_reference_implementation(spark):
    rng = Random(2)
    fragments = "a@b.c _ 😀 é . . - + @ 1 25 256 007 1.2.3.4 4111111111111111 +14155550123".split() + [
        " ",
        "4111 1111 ",
    ]
    texts = ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "+1 (415) 555-0123."]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    rows_by_id = collect_by_doc_id(sanitize(documents(spark, texts)))
    for n, text in enumerate(texts):
        assert [
            tuple(span)[:3] for span in rows_by_id[n].spans if span.kind in DETECTORS
        ] == find_pii_spans(text), text


@pytest.fixture
def witnessed():
    """Return texts in which two names co-occur with one email address. Only the first shares its prefix with non-sensitive words."""
    mentions = [
        f"Bakolini Zyxwell {generate_text(8, n)} jo@example.org {generate_text(8, 100 + n)}"
        for n in range(8)
    ]
    return [
        *mentions,
        "Ask BAKOLINI or Zyxwell.",
        *(generate_text(200, 200 + n) for n in range(91)),
    ]


def test_disclosure_is_mutual_information_over_information_content(spark, witnessed):
    expected = pytest.approx(math.log((8 / 9) / (8 / 100)) / -math.log(8 / 100))
    terms_df = disclosing_terms(documents(spark, witnessed))
    assert collect_sorted_rows(terms_df) == [
        ("bakolini", expected),
        ("zyx*", expected),
        ("zyxwell", expected),
    ]
    assert not uses_python_udf(terms_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_disclosing_terms_are_generalized_or_redacted_in_all_documents(
    spark, witnessed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(pii, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows_by_id = collect_by_doc_id(sanitize(documents(spark, witnessed)))
    assert (
        rows_by_id[0].sanitized
        == f"bak* [removed] {generate_text(8, 0)} [email] {generate_text(8, 100)}"
    )
    assert rows_by_id[8].sanitized == "Ask bak* or [removed]."
    assert all(
        rows_by_id[n].sanitized == witnessed[n] and not rows_by_id[n].spans
        for n in range(9, 100)
    )


def test_duplicates_count_as_one_cooccurrence_and_custom_detectors_are_supported(spark):
    duplicates = [f"{n} Zyxwell has told us all about jo@example.org" for n in range(5)]
    unrelated_texts = [generate_text(50, n) for n in range(20)]
    assert disclosing_terms(documents(spark, duplicates + unrelated_texts)).isEmpty()
    illness_policy = SanitizationPolicy(detectors=[Detector("illness", "dragonpox")])
    docs = documents(
        spark, ["scalitis dragonpox", "dragonpox scalitis", *unrelated_texts]
    )
    assert collect_sorted_rows(disclosing_terms(docs, illness_policy), "term") == [
        ("sca*",),
        ("scalitis",),
    ]


def test_edge_case_rows(spark):
    rows = [
        (None, "a@b.cc"),
        (1, None),
        (2, ""),
        *[(3, 'token = "0123456789abcdef" 1.2.3.4@x.org!')] * 2,
    ]
    assert collect_sorted_rows(
        sanitize(documents(spark, rows)), "doc_id", "sanitized", "note"
    ) == [
        (1, "", "extra"),
        (2, "", "extra"),
        *[(3, 'token = "[secret]" [email]!', "extra")] * 2,
        (None, "[email]", "extra"),
    ]
    assert sanitize(documents(spark, [])).isEmpty()


def test_very_long_texts(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "x 10.0.0.1 " * 10_000,
    ]
    expected = [texts[0], texts[1], "[email]", "x [ip] " * 10_000]
    assert collect_sorted_rows(
        sanitize(documents(spark, texts)), "doc_id", "sanitized"
    ) == list(enumerate(expected))


def test_distinct_texts_with_same_email_signature_count_as_separate_cooccurrences(
    spark,
):
    signed_texts = [
        f"{generate_text(60, n)}\nBakolini Zyxwell <jo@example.org>" for n in range(8)
    ]
    rows_by_id = collect_by_doc_id(
        sanitize(
            documents(
                spark,
                [*signed_texts, *(generate_text(200, 200 + n) for n in range(92))],
            )
        )
    )
    assert [rows_by_id[n].sanitized for n in range(8)] == [
        f"{generate_text(60, n)}\nbak* [removed] <[email]>" for n in range(8)
    ]


def test_near_duplicates_count_as_one_cooccurrence_regardless_of_context_before_entity(
    spark, many_partitions
):
    near_duplicates = [
        f"{generate_text(60, 0)} Zyxwell {n} jo@example.org {generate_text(60, 1)}"
        for n in range(200)
    ]
    assert disclosing_terms(
        documents(
            spark, [*near_duplicates, *(generate_text(50, n) for n in range(2, 22))]
        )
    ).isEmpty()
