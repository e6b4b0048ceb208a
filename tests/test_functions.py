"""Tests that column expressions match Python's string, JSON and hash functions."""

import hashlib
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, struct

from tablescout.functions.json_values import as_string, get_field, parse_body
from tablescout.functions.text import (
    WHITE_SPACE_AND_SEPARATORS,
    ascii_lower,
    strip,
    tokens,
)
from tablescout.functions.vectors import (
    cosine_similarity,
    euclidean_distance,
    is_nonzero,
    is_finite,
)
from tablescout.models.embedding import HashingEmbedder, embed_texts
from tablescout.session import create_local_dataframe


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), f"value {data_type}")
        .select(expression)
        .collect()
    ]


def test_strip_with_separators_matches_python_strip(spark):
    texts = [
        f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(1, 0x3100)
    ]
    assert evaluate(spark, strip("value", WHITE_SPACE_AND_SEPARATORS), texts) == [
        text.strip() for text in texts
    ]


def test_default_strip_keeps_separators_and_converts_null_to_empty_string(spark):
    assert evaluate(spark, strip("value"), ["\x1c a\xa0\n", None]) == ["\x1c a", ""]


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, ascii_lower("value"), ["İD_ƏX", "Plain_ID", None]) == [
        "İd_Əx",
        "plain_id",
        None,
    ]


def test_tokens_does_not_split_azerbaijani_or_russian_words(spark):
    assert evaluate(spark, tokens("value"), ["QAİMƏ_2: Счёт!", " ?"]) == [
        ["qaimə", "2", "счёт"],
        [],
    ]


def test_parse_body_matches_strict_json_parser_on_corrupted_input(spark):
    # The corruption is synthetic: fuzz a valid body by dropping or replacing random characters.
    valid_body = (
        '{"a": [1.5, {"q": "x"}], "q": "\\u0259 \\"y\\" \\\\", "b": null, "c": true}'
    )
    rng = random.Random(0)
    bodies = [valid_body]
    for _ in range(3000):
        chars = list(valid_body)
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                ["", "", *"{}[]\",:\\'\n q0s"]
            )
        bodies.append("".join(chars))

    def parse_with_stdlib(body):
        try:
            document = json.loads(body)
        except ValueError:
            return False, None
        if not isinstance(document, dict):
            return False, None
        return True, document["q"] if isinstance(document.get("q"), str) else None

    parsed_col = parse_body("value", ["q"])
    results = evaluate(
        spark,
        struct(parsed_col.isNotNull(), as_string(get_field(parsed_col, "q"))),
        bodies,
    )
    assert [
        body
        for body, result in zip(bodies, results)
        if tuple(result) != parse_with_stdlib(body)
    ] == []


def test_parses_long_escaped_string_without_truncation(spark):
    text = 'ə"\\\n' * 100_000
    assert evaluate(
        spark,
        as_string(get_field(parse_body("value", ["q"]), "q")),
        [json.dumps({"q": text})],
    ) == [text]


def test_vector_predicates(spark):
    vectors = [
        [1.0, 0.0],
        [0.0, -0.0],
        [-1.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    assert (
        evaluate(spark, is_finite("value"), vectors, "array<float>")
        == [True] * 3 + [False] * 4
    )
    assert evaluate(spark, is_nonzero("value"), vectors[:3], "array<float>") == [
        True,
        False,
        True,
    ]


def test_cosine_similarity_and_euclidean_distance(spark):
    query_vector = array(lit(3.0), lit(4.0))
    vectors = [[6.0, 8.0], [0.0, 0.0], [4.0, -3.0]]
    assert evaluate(
        spark, cosine_similarity("value", query_vector), vectors, "array<float>"
    ) == [1.0, None, 0.0]
    assert evaluate(
        spark, euclidean_distance("value", query_vector), vectors, "array<float>"
    ) == [5.0, 5.0, math.sqrt(50)]


@pytest.mark.parametrize("dims", [64, 3072])
def test_hashing_embedder_counts_tokens_by_md5_bucket(spark, dims):
    counts = np.zeros(dims)
    for token in ("ödəniş", "ödəniş", "ili", "2025"):
        counts[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % dims] += 1
    texts_df = create_local_dataframe(
        spark, zip(["Ödəniş İLİ, ödəniş-2025", "--", None]), "text string"
    )
    text_row, no_tokens_row, null_row = embed_texts(
        texts_df, "text", HashingEmbedder(dims)
    ).collect()
    assert (text_row.model, text_row.dims) == (f"hash-{dims}", dims)
    assert (
        text_row.embedding
        == (counts / np.linalg.norm(counts)).astype(np.float32).tolist()
    )
    assert no_tokens_row.embedding == null_row.embedding == [0.0] * dims
