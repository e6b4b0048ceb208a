"""Test the named queries on the input tables against SQL or pure-Python reference implementations."""

import hashlib
import html
import re

import pytest

from tablescout.llm import queries, queries_sql
from tests.llm.corpora import documents, generate_text
from tests.llm.plain import (
    find_pii_spans,
    count_reference_tokens,
    compute_quality_counts,
)
from tests.support import assert_same_table, read_pandas, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        read_pandas(data_dir, "documents")
        .set_index("doc_id")
        .text.fillna("")
        .sort_index()
    )


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.near_duplicates])
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, getattr(queries_sql, query.__name__.upper()))
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def test_quality_rules(spark, data_dir, texts):
    rows = collect_sorted_rows(queries.quality_rules(spark, data_dir))
    assert [row[:6] for row in rows] == [
        (doc_id, *compute_quality_counts(text)) for doc_id, text in texts.items()
    ]
    for _, n_words, *_, n_repeat_words, base_failed, kept, _ in rows:
        assert base_failed == (n_words < 10 or 5 * n_repeat_words > n_words) and not (
            base_failed and kept
        )


def test_personal_data(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = find_pii_spans(text)
        counts = (
            sum(span_kind == kind for *_, span_kind in spans)
            for kind in queries.PERSONAL_KINDS
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert [
        row[:6] for row in collect_sorted_rows(queries.personal_data(spark, data_dir))
    ] == expected


def test_source_mix(spark, data_dir, texts):
    mixed_pdf = queries.source_mix(spark, data_dir).toPandas().sort_values("doc_id")
    assert mixed_pdf["size"].tolist() == [len(text.encode().split()) for text in texts]
    source_stats = mixed_pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()


def test_deduplicated_lines(spark, data_dir, texts):
    result_pdf = queries.deduplicated_lines(spark, data_dir).toPandas()
    input_lines, output_lines = (
        list(filter(str.strip, "\n".join(column).split("\n")))
        for column in (texts, result_pdf.text)
    )
    assert result_pdf.n_equal_lines.sum() == len(input_lines) - len(set(input_lines))
    assert (
        len(output_lines)
        == len(set(output_lines) & set(input_lines))
        == len(set(input_lines)) - result_pdf.n_near_lines.sum()
    )


def test_main_text(spark, data_dir):
    expected = []
    for page_id, url, page_html in (
        read_pandas(data_dir, "pages").sort_values("page_id").itertuples(index=False)
    ):
        blocks = re.split(
            "(?:<[^>]*>)+", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.main_text(spark, data_dir)) == expected


def test_repeated_passages_flags_documents_with_removed_bytes_regardless_of_length(
    spark, tmp_path
):
    # Synthetic texts: one pair shares exactly 400 bytes, the other 399.
    at_threshold, below_threshold = (
        generate_text(100, seed).encode("ascii", "ignore")[:n].decode()
        for seed, n in [(1, 400), (2, 399)]
    )
    corpus = [
        at_threshold,
        f"1{at_threshold}2",
        below_threshold,
        f"3{below_threshold}4",
        generate_text(2000, 3),
        "é" * 201,
        "",
        None,
    ]
    documents(spark, corpus).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        queries.repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "has_repeats",
    ) == [
        (0, 400, True),
        (1, 400, True),
        (2, 0, False),
        (3, 0, False),
        (4, 0, False),
        (5, 402, True),
        (6, 0, False),
        (7, 0, False),
    ]


def test_repeated_passages_reports_over_fifty_shared_words_without_removing_them(
    spark, tmp_path
):
    # Synthetic texts: pairs that share 51 short words, 50 short words, and 120 words with different whitespace.
    at_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("a", 51), ("b", 50)]
    )
    corpus = [
        at_threshold,
        f"one {at_threshold} two",
        below_threshold,
        f"three {below_threshold} four",
    ]
    corpus += [
        generate_text(120, 1),
        generate_text(120, 1).replace(" ", "\r\n"),
        generate_text(2000, 2),
        "",
        None,
    ]
    documents(spark, corpus).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_sorted_rows(
        queries.repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_repeated_words",
    )
    assert rows == [
        (doc_id, 0, n_words)
        for doc_id, n_words in enumerate([51, 51, 0, 0, 120, 120, 0, 0, 0])
    ]


def test_benchmark_leaks(spark, data_dir, texts):
    def extract_ngrams(text, ngram_size):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[n:] for n in range(ngram_size))))

    def find_overlapping_doc_ids(ngram_size):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item, ngram_size)
                for item in read_pandas(data_dir, "benchmark").text
            )
        )
        return {
            doc_id
            for doc_id, text in texts.items()
            if benchmark_ngrams & extract_ngrams(text, ngram_size)
        }

    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(5)
    )


def test_license_scan(spark, data_dir, texts):
    licensed_ids = {
        row.doc_id
        for row in queries.license_scan(spark, data_dir).collect()
        if row.licenses
    }
    assert (
        set()
        < licensed_ids
        <= set(texts.index[texts.str.contains("(?i)licen[cs]e|rights reserved")])
    )
    assert (
        set(texts.index[texts.str.contains(r"(?m)^Released under the MIT License\.$")])
        <= licensed_ids
    )


def test_token_counts(spark, data_dir, texts):
    counts = {
        doc_id: count_reference_tokens(queries.TOKENIZER_FILE, text)
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 2048)
        for doc_id, n in counts.items()
    ]
    assert collect_sorted_rows(queries.token_counts(spark, data_dir)) == expected
