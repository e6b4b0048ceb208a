"""Helpers for converting vectors between Arrow and NumPy, and for reducing a DataFrame to a matrix."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Maximum bytes of partial results sent to a single task or to the driver.
_GATHER_BYTES = 512 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert an Arrow vector column to a matrix. Raises unless each vector has exactly ``dims`` finite elements."""
    if (
        vectors.null_count
        or pc.any(pc.not_equal(pc.list_value_length(vectors), dims)).as_py()
    ):
        raise ValueError(f"Every vector must have {dims} elements")
    matrix = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, dims)
    if not np.isfinite(matrix).all():
        raise ValueError("Vectors must not hold null, NaN or infinite elements")
    return matrix


def to_vectors(matrix: np.ndarray, dtype: type = np.float32) -> pa.Array:
    """Convert a matrix to an Arrow vector column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(dtype).ravel())


def to_lists(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    """Group ``values`` by row index into a column of ``n_rows`` lists, preserving order within each list."""
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(row_indices, minlength=n_rows))]
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(row_indices, kind="stable"))
    )


def rows_to_bytes(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    """Return each matrix row as raw bytes."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())]
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), buffers
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(matrix, dtype=np.float64).sum(axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between left and right rows, subject to rounding error."""
    return np.maximum(
        squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T, 0.0
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index i repeated ``counts[i]`` times, and each element's zero-based offset within its run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


class DistinctRows:
    """Deduplicated matrix rows. ``order`` lists the occurrences of row i from ``starts[i]`` on, by ascending id."""

    def __init__(self, matrix: np.ndarray, ids: np.ndarray | None = None):
        self.index = rows_to_bytes(matrix).dictionary_encode().indices.to_numpy()
        self.keep(
            np.argsort(self.index, kind="stable")
            if ids is None
            else np.lexsort((ids, self.index))
        )
        self.distinct = matrix[self.order[self.starts]]

    def keep(self, order: np.ndarray) -> None:
        """Keep only the occurrences in ``order``, which must include at least one of each distinct row."""
        self.order = order
        self.counts = np.bincount(self.index[order])
        self.starts = np.cumsum(self.counts) - self.counts


def reduce_batches(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    combine: np.ufunc = np.add,
    identity: float = 0.0,
) -> np.ndarray:
    """Reduce ``map_batch(batch)`` element-wise over a scanned, cached or checkpointed DataFrame.

    Each task combines its own batches and emits only the cells that differ from ``identity``. When there
    are many tasks, their results are merged with a tree reduction.
    """
    size = math.prod(shape)

    def merge_partials(partials: Iterable[tuple]) -> np.ndarray:
        total = np.full(size, identity)
        for indices, values in partials:
            total[indices] = combine(total[indices], values)
        return total

    def reduce_partitions(
        input_df: DataFrame, get_partials: Callable[[pa.RecordBatch], Iterable[tuple]]
    ) -> DataFrame:
        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = merge_partials(chain.from_iterable(map(get_partials, batches)))
            indices = np.flatnonzero(total != identity)
            yield pa.record_batch(
                {"cells": [indices.tobytes()], "values": [total[indices].tobytes()]}
            )

        return input_df.mapInArrow(reduce_partition, "cells binary, values binary")

    def deserialize_partials(results: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
        for indices, values in zip(*results.columns):
            yield np.frombuffer(indices.as_py(), np.int64), np.frombuffer(
                values.as_py()
            )

    results = reduce_partitions(
        df, lambda batch: [(slice(None), map_batch(batch).ravel())]
    )
    n_results = df.rdd.getNumPartitions()
    fan_in = max(2, _GATHER_BYTES // max(1, 16 * size))
    while n_results > fan_in:
        n_results = math.ceil(n_results / fan_in)
        results = reduce_partitions(
            results.repartition(n_results), deserialize_partials
        )
    return merge_partials(deserialize_partials(results.toArrow())).reshape(shape)
