"""Tests for rule-based quality filtering."""

from random import Random

from tablescout.llm.quality import (
    QualityRule,
    assess_quality,
    drop_low_quality_documents,
)
from tablescout.session import create_local_dataframe
from tablescout.sources.tables import read_table
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    uses_python_udf,
    words,
)
from tests.llm.plain import compute_quality_counts
from tests.support import get_executed_plan, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "b ", "\n", "\r", "\x0b", "#", "\xa0", "😀", " "]
    texts = [
        None,
        "",
        " \n ",
        "x " * 6,
        "ab c d e f a bc d e f",
        "go " * 200_000,
        generate_text(200_000, 1),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(100)]
    expected = [(n, *compute_quality_counts(text)) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(
            assess_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_each_rule_rejects_only_the_violating_document(spark):
    lines = [generate_text(12, seed) for seed in range(12)]
    text_by_rule = {
        None: "\n".join(lines),
        "n_words": generate_text(9, 0),
        "repeat_word_ratio": f"{generate_text(60, 0)} {generate_text(10, 0)}",
        "mean_word_length": " ".join(word * 5 for word in words(20, 0)),
        "symbol_ratio": " # ".join(words(60, 0)),
        "non_letter_ratio": " ".join(f"the {n}12345" for n in range(40)),
        "capital_ratio": generate_text(60, 0).upper(),
        "stop_word_ratio": " ".join(word for word in words(90, 0) if len(word) > 3),
        "dup_line_ratio": "\n".join([generate_text(60, 0), *["Home"] * 4]),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    actual = collect_sorted_rows(
        assess_quality(documents(spark, text_by_rule.values())),
        "doc_id",
        "failed_rules",
        "kept",
    )
    assert actual == [
        (n, [rule] if rule else [], rule is None) for n, rule in enumerate(text_by_rule)
    ]


def test_bounds_are_inclusive_and_unknown_languages_skip_stop_word_rule(spark):
    rows = [(1, "bir iki", "tr"), (2, "bir iki", "en"), (3, "bir iki üç", "tr")]
    docs = create_local_dataframe(spark, rows, "doc_id int, text string, lang string")
    rules = [QualityRule("n_words", 2, 2), QualityRule("stop_word_ratio", low=0.1)]
    assert collect_sorted_rows(drop_low_quality_documents(docs, rules), "doc_id") == [
        (1,)
    ]


def test_edge_case_rows_and_column_name_collisions(spark):
    valid_text = generate_text(30, 0)
    docs = documents(
        spark, [(None, valid_text), (1, valid_text), (1, valid_text), (2, None)]
    )
    filtered_df = drop_low_quality_documents(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (1, "extra"),
        (1, "extra"),
        (None, "extra"),
    ]
    assert (
        collect_by_doc_id(assess_quality(docs))[2].asDict().items()
        >= {"kept": False, "record": "extra"}.items()
    )
    assert assess_quality(documents(spark, [])).isEmpty()


def test_assessment_matches_labels_without_shuffle_or_python_udf(spark, data_dir):
    assessed_df = assess_quality(read_table(spark, data_dir, "documents"))
    assert "Exchange" not in get_executed_plan(assessed_df) and not uses_python_udf(
        assessed_df
    )
    labeled_rows = collect_sorted_rows(
        assessed_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "kept",
        "quality",
    )
    assert sum(kept == bool(label) for kept, label in labeled_rows) > 0.95 * len(
        labeled_rows
    )
