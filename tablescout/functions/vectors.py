"""Expressions over ``array<float>`` columns. All arithmetic is in double precision."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    lit,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)


def is_nonzero(vector: Column | str = "embedding") -> Column:
    """Return true if the vector has a nonzero element, which cosine similarity requires."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def is_finite(vector: Column | str) -> Column:
    """Return true if no element is null, NaN or infinite."""
    # array_contains returns null, not false, when the value is absent but a null element is present.
    has_no_nan_or_null = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    return (
        has_no_nan_or_null
        & (array_max(vector) < math.inf)
        & (array_min(vector) > -math.inf)
    )


def fingerprint(vector: Column | str = "embedding") -> Column:
    """Compute a 128-bit hash of a vector, which is a much faster grouping or join key than the array itself."""
    return struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    return _array_sum(zip_with(left, right, lambda x, y: x.cast("double") * y))


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two vectors, or null if either is a zero vector."""
    return try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean (L2) distance between two vectors."""
    diffs = zip_with(left, right, lambda x, y: x.cast("double") - y)
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
