"""Queries that run each operator with its production settings on a directory of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tablescout.llm import (
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    mixing,
    pii,
    quality,
    repeats,
)
from tablescout.llm.documents import text_or_empty
from tablescout.llm.html_extraction import extract_main_text, train_labeller
from tablescout.llm.token_counts import count_tokens
from tablescout.session import repartition_if_small
from tablescout.sources.tables import read_table

PERSONAL_KINDS = ("email", "ip", "card", "phone")
WEIGHT_CYCLE = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PASSAGE_WORDS = 51


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it by ``doc_id`` if it is small."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and quality results per document. ``base_failed`` flags text that is too short or repetitive."""
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    assessed_docs = quality.assess_quality(read_documents(spark, data_dir))
    return assessed_docs.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII counts, a hash of the PII spans, all redaction spans and a hash of the sanitized text per document."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.sanitize(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PERSONAL_KINDS
        ),
        sha2(serialize_spans(filter_spans_by_kind(*PERSONAL_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
        sha2("sanitized", 256).alias("sanitized_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a budget of 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    mixed_docs = mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, WEIGHT_CYCLE)
    )
    sampled_words = col("size") * col("copies")
    return mixed_docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one character or, unless they are short, one word."""
    deduplicated_docs = line_dedup.deduplicate_lines(read_documents(spark, data_dir))
    return deduplicated_docs.select("doc_id", "n_equal_lines", "n_near_lines", "text")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a labeller trained on a sample of the pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted_pages = extract_main_text(
        repartition_if_small(pages, "page_id"), train_labeller(pages)
    )
    return extracted_pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400 bytes or more and return per-document statistics and a hash of the rest.

    ``n_bytes`` is the original length, and ``has_repeats`` flags documents that had any content removed.
    ``n_repeated_words`` counts the words in repeated passages of over 50 words, whether or not they are removed.
    """
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    n_repeated_words = aggregate(
        "repeated_words",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_repeats(
        read_documents(spark, data_dir), min_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("removed") > 0).alias("has_repeats"),
        n_repeated_words.alias("n_repeated_words"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (five-word shingles, Jaccard threshold 0.8)."""
    clustered_docs = jaccard_join.near_duplicates(read_documents(spark, data_dir))
    return clustered_docs.select("doc_id", "class_id", "n_links", "is_duplicate")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word sequence with a benchmark item, allowing up to two substitutions."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged_docs = decontamination.flag_contamination(
        read_documents(spark, data_dir), benchmark
    )
    return flagged_docs.select("doc_id", "contaminated", "n_items", "longest_leak")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses detected in each document as a comma-separated string."""
    scanned_docs = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned_docs.select(
        "doc_id", array_join("licenses", ",").alias("licenses"), "is_license_text"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
