"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tablescout import schemas
from tablescout.session import create_local_dataframe

MONDAY = date(2025, 3, 3)
NOON = datetime(2025, 3, 3, 12)


def make_describe_rows(
    table,
    columns,
    comment=None,
    *,
    catalog="bank",
    namespace="core",
    week=0,
    trailer=(),
    details=(),
):
    """Build a table's DESCRIBE and DESCRIBE EXTENDED rows from (name, type, comment) tuples in ``columns``."""
    describe_output = [*columns, *trailer]
    extended_output = [
        *describe_output,
        ("", "", ""),
        ("# Detailed Table Information", "", ""),
        *details,
    ]
    if comment is not None:
        extended_output.append(("Comment", comment, ""))
    snapshot_key = (catalog, MONDAY + timedelta(weeks=week), namespace, table)
    return [
        (*snapshot_key, command, seq, *values, None, NOON + timedelta(seconds=seq))
        for command, output in (
            ("describe", describe_output),
            ("describe_extended", extended_output),
        )
        for seq, values in enumerate(output, start=1)
    ]


def failing(rows, command, error="permission denied"):
    """Return ``rows`` with the output of ``command`` replaced by an error row, or dropped if ``error`` is None."""
    other_rows = [row for row in rows if row[4] != command]
    return (
        other_rows
        if error is None
        else [*other_rows, (*rows[0][:4], command, 1, None, None, None, error, NOON)]
    )


def item(description="text", **fields):
    return {"obj_type": "column", "description": description, **fields}


def make_payload(*items):
    return json.dumps({"items": list(items)})


def make_requests_df(spark, bodies, first_id=1):
    rows = [
        (request_id, NOON + timedelta(minutes=request_id), body)
        for request_id, body in enumerate(bodies, start=first_id)
    ]
    return create_local_dataframe(spark, rows, schemas.INGEST_REQUESTS)


def make_text_row(
    text_id,
    description="text",
    obj_type="column",
    table="t",
    column="c",
    source="describe",
):
    return (
        text_id,
        obj_type,
        "bank",
        "core",
        table,
        column,
        "int",
        description,
        source,
    )


def make_vectors_df(spark, matrix, ids=None):
    ids = range(1, len(matrix) + 1) if ids is None else ids
    rows = [
        (int(text_id), "m", len(vector), list(map(float, vector)))
        for text_id, vector in zip(ids, matrix)
    ]
    return create_local_dataframe(spark, rows, schemas.TEXT_VECTORS)


def make_questions_df(spark, matrix, limits):
    rows = [
        (question_id, int(top_k), list(map(float, vector)))
        for question_id, (vector, top_k) in enumerate(zip(matrix, limits))
    ]
    return create_local_dataframe(
        spark, rows, "question_id bigint, top_k int, embedding array<float>"
    )


def make_clustered_vectors(num_vectors, dims=8, seed=0):
    """Generate vectors around six centroids, with about a third being exact duplicates of the first centroid."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(99).normal(size=(6, dims))
    matrix = centroids[rng.integers(6, size=num_vectors)] + 0.25 * rng.normal(
        size=(num_vectors, dims)
    )
    matrix[rng.random(num_vectors) < 1 / 3] = centroids[0]
    return matrix.astype(np.float32)


def compute_pairwise_distances(questions, vectors, metric="euclidean", decimals=None):
    """Compute the question-by-vector distance matrix by brute force."""
    questions = np.asarray(questions, np.float64)
    vectors = np.asarray(vectors, np.float64)
    if metric == "cosine":
        norm_products = np.outer(
            np.linalg.norm(questions, axis=1), np.linalg.norm(vectors, axis=1)
        )
        distances = (
            1
            - np.array([(vectors * question).sum(axis=1) for question in questions])
            / norm_products
        )
    else:
        distances = np.array(
            [np.sqrt(((vectors - question) ** 2).sum(axis=1)) for question in questions]
        )
    return distances if decimals is None else distances.round(decimals)


def brute_force_hits(distances, ids, limits, groups=None, per_group=None):
    """Return the exact top-k hits as (question_id, rank, id) rows, breaking distance ties by ID."""
    hits = []
    for question_id, (question_distances, limit) in enumerate(zip(distances, limits)):
        order = np.lexsort((ids, question_distances))
        if per_group:
            order = [
                idx
                for position, idx in enumerate(order)
                if (groups[order[:position]] == groups[idx]).sum() < per_group
            ]
        hits += [
            (question_id, rank, int(ids[idx]))
            for rank, idx in enumerate(order[: max(0, limit)], start=1)
        ]
    return hits


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def read_pandas(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order, with a 1e-9 float tolerance."""

    def get_sorted_rows(table):
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float | list)]
            ),
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, abs_tol=1e-9)
        return left == right

    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        get_sorted_rows(actual), get_sorted_rows(expected)
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
