"""Threshold-based quality rules, compiled into a single projection with no shuffles or UDFs.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tablescout.llm.arrays import count_covered_positions, indices, let
from tablescout.llm.documents import WORD, text_or_empty, expand_struct, words_of

REPEAT_WINDOW = 5

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as be by for from have in is it of on that the this to was with".split(),
    "es": "al como con de del el en es la las los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}


class QualityRule(NamedTuple):
    """Inclusive bounds ``low`` and ``high`` on a metric, applied to texts with at least ``from_words`` words."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0


QUALITY_RULES = (
    QualityRule("n_words", low=10),
    QualityRule("repeat_word_ratio", high=0.2),
    QualityRule("mean_word_length", low=2, high=12),
    QualityRule("symbol_ratio", high=0.1, from_words=10),
    QualityRule("non_letter_ratio", high=0.4, from_words=50),
    QualityRule("capital_ratio", high=0.5),
    QualityRule("stop_word_ratio", low=0.03, from_words=50),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", high=0.3, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Return ``docs`` with quality metrics, ``failed_rules`` (the out-of-bounds metrics) and a ``kept`` flag.

    Rows are evaluated independently, so duplicate rows get identical results. Null or empty text has zero
    counts and null ratios. A null ratio never fails a rule, and bounds are inclusive. Stop words from all
    languages are counted in every text; the ratio is null if a ``lang`` column names a language with no list.
    """
    return expand_struct(docs, _evaluate_rules(docs, rules, stop_words))


def drop_low_quality_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``assess_quality``, without adding columns."""
    return docs.filter(_evaluate_rules(docs, rules, stop_words)["kept"])


def _evaluate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    stop_words: Mapping[str, Sequence[str]],
) -> Column:
    language = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    has_stop_words = coalesce(language.isin(*stop_words), lit(True))

    def evaluate(counts: Column) -> Column:
        metrics = _compute_metrics(counts, has_stop_words)

        def check_rule(rule: QualityRule) -> Column:
            is_out_of_bounds = ~metrics[rule.measure].between(rule.low, rule.high)
            return when(
                is_out_of_bounds & (counts["n_words"] >= rule.from_words), rule.measure
            )

        failed_rules = array_compact(
            array(*map(check_rule, rules)).cast("array<string>")
        )
        result_fields = {
            **metrics,
            "failed_rules": failed_rules,
            "kept": size(failed_rules) == 0,
        }
        return struct(*(value.alias(name) for name, value in result_fields.items()))

    return let(
        _compute_counts(
            text_or_empty(),
            sorted({word for words in stop_words.values() for word in words}),
        ),
        evaluate,
    )


def _compute_metrics(counts: Column, has_stop_words: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(counts[numerator], counts[denominator])

    return {
        **{
            name: counts[name]
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        },
        "mean_word_length": ratio("word_chars", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "non_letter_ratio": ratio("n_non_letters", "word_chars"),
        "capital_ratio": ratio("n_capitals", "word_chars"),
        "stop_word_ratio": when(has_stop_words, ratio("n_stop_words", "n_words")),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        trimmed_lines = transform(lines, lambda line: rtrim(line, lit(" \t\r")))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(
                    trimmed_lines,
                    lambda line: line.endswith("...") | line.endswith("…"),
                )
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words_of(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams repeated within the text. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1)["hash"] == ngram["hash"]) | (
                get(sorted_ngrams, i + 1)["hash"] == ngram["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        n_words = let(
            let(sorted_ngrams, find_duplicate_starts),
            lambda starts: count_covered_positions(starts, lit(REPEAT_WINDOW)),
        )
        return when(all_distinct, 0).otherwise(n_words)

    starts = indices(size(words) - REPEAT_WINDOW + 1)
    return let(
        transform(
            starts,
            lambda start: xxhash64(
                *(words[start + offset] for offset in range(REPEAT_WINDOW))
            ),
        ),
        count_covered_words,
    )
