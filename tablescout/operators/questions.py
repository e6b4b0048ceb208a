"""Question requests: JSON documents ``{"question": "...", "top_k": 12}``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    json_object_keys,
    lit,
    lower,
    replace,
    when,
)

from tablescout.functions.json_values import as_string, get_field, parse_body
from tablescout.functions.text import tokens
from tablescout.operators.joins import most_frequent

DEFAULT_TOP_K = 12
# "Table" in Azerbaijani, in its ASCII transliteration, and in English.
TABLE_KEYWORDS = ("cədvəl", "cedvel", "table")

_TOP_K_PATTERN = r"\A[0-9]{1,9}\z"


def extract_question_text(body: Column | str = "body") -> Column:
    """Return the decoded question from a request body, or null if it has none. Does not validate ``top_k``."""
    return as_string(get_field(parse_body(body, ["question"]), "question"))


def validate_questions(
    requests: DataFrame, default_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Parse each ``body``, adding ``question`` and ``top_k`` if it is valid and a ``reject_reason`` otherwise.

    The reason is 'not_object', 'bad_question' or 'bad_top_k'. ``top_k`` is optional, but if present
    it must be one to nine digits, quoted or unquoted.
    """
    document = col("_document")
    question = as_string(get_field(document, "question"))
    raw_top_k = get_field(document, "top_k")
    # The parser normalizes -0 to 0. Parse again with -0 replaced by -1 to detect the sign.
    signed_top_k = get_field(
        parse_body(replace("body", lit("-0"), lit("-1")), ["top_k"]), "top_k"
    )
    top_k_text = when(raw_top_k == "0", signed_top_k).otherwise(
        coalesce(as_string(raw_top_k), raw_top_k)
    )
    is_absent = raw_top_k.isNull() & ~array_contains(json_object_keys("body"), "top_k")
    top_k = when(top_k_text.rlike(_TOP_K_PATTERN), top_k_text.try_cast("int")).when(
        is_absent, default_k
    )
    reason = (
        when(document.isNull(), "not_object")
        .when(question.isNull(), "bad_question")
        .when(top_k.isNull(), "bad_top_k")
    )
    is_valid = col("reject_reason").isNull()
    return (
        requests.withColumn("_document", parse_body("body", ["question", "top_k"]))
        .withColumn("reject_reason", reason)
        .withColumns(
            {"question": when(is_valid, question), "top_k": when(is_valid, top_k)}
        )
        .drop("_document")
    )


def with_default_top_k(
    questions: DataFrame, default_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Fill null ``top_k`` values with ``default_k``."""
    return questions.fillna({"top_k": default_k})


def with_top_k(questions: DataFrame, k: int) -> DataFrame:
    """Set ``top_k`` to ``k`` for every question, overriding the requested value."""
    return questions.withColumn("top_k", lit(k))


def get_requests_with_embedding(requests: DataFrame) -> DataFrame:
    """Return the deduplicated logged requests that have an embedding, as (question_id, asked_at, embedding)."""
    embedded = requests.filter(col("embedding").isNotNull()).dropDuplicates(
        ["request_id"]
    )
    return embedded.select(
        col("request_id").alias("question_id"), "asked_at", "embedding"
    )


def get_requests_with_question(requests: DataFrame) -> DataFrame:
    """Return the deduplicated logged requests that have a question, as (request_id, asked_at, question)."""
    return (
        requests.select(
            "request_id", "asked_at", extract_question_text().alias("question")
        )
        .dropna()
        .distinct()
    )


def detect_table_intent(
    questions: DataFrame, keywords: Sequence[str] = TABLE_KEYWORDS
) -> DataFrame:
    """Add ``prefer_tables``, which is true if the lowercased question contains any keyword as a substring."""
    keyword_matches = (lower("question").contains(keyword) for keyword in keywords)
    return questions.withColumn(
        "prefer_tables", reduce(or_, keyword_matches, lit(False))
    )


def find_repeated_questions(requests: DataFrame) -> DataFrame:
    """Return the questions asked at least twice, ignoring case, punctuation and whitespace."""
    variant_stats = (
        get_requests_with_question(requests)
        .groupBy("question")
        .agg(
            count("*").alias("n"),
            F.min("asked_at").alias("first"),
            F.max("asked_at").alias("last"),
        )
    )
    normalized_stats = variant_stats.groupBy(
        array_join(tokens("question"), " ").alias("wording")
    ).agg(
        F.sum("n").alias("n_requests"),
        count("*").alias("n_spellings"),
        F.min("first").alias("first_asked_at"),
        F.max("last").alias("last_asked_at"),
        most_frequent("question", "n").alias("example"),
    )
    return normalized_stats.filter(when(col("n_requests") > 1, col("wording") != ""))
