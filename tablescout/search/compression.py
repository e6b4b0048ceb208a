"""Scalar quantization of vectors to at most one byte per element, and search over the quantized codes.

Each vector is stored as a four-byte scale (its maximum absolute value) followed by its scaled elements,
using as many bits as the remaining bytes allow. No training is needed, and because the scale is per
vector, large-magnitude outliers do not reduce the precision of other vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablescout.functions.vectors import euclidean_distance
from tablescout.operators.joins import top_n_per_group
from tablescout.search.knn import knn_join
from tablescout.search.matrices import rows_to_bytes, to_matrix
from tablescout.search.space import Space

COMPRESSED_SCHEMA = "text_id bigint, code binary"

_SCALE_BYTES = 4


def _bits_per_element(dims: int) -> int:
    bits = 8 * (dims - _SCALE_BYTES) // dims
    if bits < 4:
        raise ValueError("Vectors of fewer than 8 elements are too short to compress")
    return bits


def encode(matrix: np.ndarray) -> np.ndarray:
    """Quantize each vector into a row of bytes."""
    bits = _bits_per_element(matrix.shape[1])
    steps = 2 ** (bits - 1) - 1
    scales = np.abs(matrix).max(axis=1, keepdims=True).astype("<f4")
    levels = (np.rint(matrix / np.where(scales > 0, scales, 1) * steps) + steps).astype(
        np.uint8
    )
    low_bits = np.unpackbits(levels, axis=1).reshape(*levels.shape, 8)[:, :, 8 - bits :]
    return np.hstack(
        [scales.view(np.uint8), np.packbits(low_bits.reshape(len(matrix), -1), axis=1)]
    )


def decode(codes: np.ndarray, dims: int) -> np.ndarray:
    """Reconstruct approximate vectors from their quantized codes."""
    bits = _bits_per_element(dims)
    steps = 2 ** (bits - 1) - 1
    scales = np.ascontiguousarray(codes[:, :_SCALE_BYTES]).view("<f4")
    packed = np.pad(codes[:, _SCALE_BYTES:], ((0, 0), (0, 1))).astype(np.uint16)
    byte, bit = np.divmod(np.arange(dims) * bits, 8)
    levels = (packed[:, byte] << 8 | packed[:, byte + 1]) >> (16 - bits - bit).astype(
        np.uint16
    ) & (2**bits - 1)
    return (levels.astype(np.float32) - steps) / steps * scales


@dataclass(frozen=True)
class _CompressedSpace(Space):
    """A ``Space`` that also accepts quantized codes, so that decoding is deferred to the search task."""

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        if pa.types.is_list(vectors.type):
            return to_matrix(vectors, self.dims)
        width = encode(np.zeros((1, self.dims))).shape[1]
        return decode(
            np.frombuffer(b"".join(vectors.to_pylist()), np.uint8).reshape(-1, width),
            self.dims,
        )


def compress_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """Quantize vectors into (text_id, code) rows. Codes are self-contained, so search needs no codebook."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = rows_to_bytes(encode(to_matrix(batch["embedding"], dims))).cast(
                pa.binary()
            )
            yield pa.record_batch({"text_id": batch["text_id"], "code": codes})

    return vectors.select("text_id", "embedding").mapInArrow(
        compress, COMPRESSED_SCHEMA
    )


def compressed_search(
    questions: DataFrame,
    codes: DataFrame,
    vectors: DataFrame,
    dims: int,
    k: int = 12,
    oversampling: int = 4,
) -> DataFrame:
    """Find each question's ``k * oversampling`` nearest codes, rerank by exact distance and return the top ``k``."""
    candidates = knn_join(
        questions.withColumn("top_k", lit(k * oversampling)),
        codes.withColumnRenamed("code", "embedding"),
        _CompressedSpace(dims),
    )
    rescored = (
        candidates.join(
            vectors.select("text_id", col("embedding").alias("stored")), "text_id"
        )
        .join(questions.select("question_id", "embedding"), "question_id")
        .select(
            "question_id",
            "text_id",
            euclidean_distance("embedding", "stored").alias("distance"),
        )
    )
    ranked = top_n_per_group(rescored, ["question_id"], ["distance", "text_id"], k)
    return ranked.select("question_id", "rank", "text_id", "distance")
