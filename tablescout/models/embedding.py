"""Embedding models. Descriptions and questions must be embedded with the same model to be comparable."""

import hashlib
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, char_length, coalesce, col, lit, when

from tablescout.functions.text import null_to_empty, tokens
from tablescout.schemas import VECTOR
from tablescout.search.matrices import to_vectors, normalize_rows


class Embedder(Protocol):
    """Embeds a text column as ``dims``-dimensional vectors, which are stored under the name ``model``."""

    model: str
    dims: int

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add ``embedding``, or ``error`` on failure. Re-evaluating the result must return the same rows."""


def embed_texts(df: DataFrame, text_column: str, embedder: Embedder) -> DataFrame:
    """Add ``model``, ``dims``, ``embedding`` and ``error`` for the text in ``text_column``."""
    model_columns = {"model": lit(embedder.model), "dims": lit(embedder.dims)}
    return embedder.embed(df.drop("embedding"), text_column).withColumns(model_columns)


def _token_hash(token: str) -> int:
    return int(hashlib.md5(token.encode(), usedforsecurity=False).hexdigest()[:8], 16)


@dataclass(frozen=True)
class HashingEmbedder:
    """Feature hashing (Weinberger et al., 2009): L2-normalized token counts per MD5 bucket.

    It needs no training or network access, and captures lexical rather than semantic similarity. Text
    without tokens maps to the zero vector.
    """

    dims: int = 64

    @property
    def model(self) -> str:
        """The model name under which the embeddings are stored."""
        return f"hash-{self.dims}"

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add ``embedding`` and an ``error`` column that is always null."""
        dims = self.dims

        # Use a UDF because Spark has no scatter function, and higher-order array functions cost O(dims) per token.
        @arrow_udf(VECTOR)
        def embed_tokens(token_lists: pa.Array) -> pa.Array:
            encoded = token_lists.flatten().dictionary_encode()
            buckets = np.array(
                [_token_hash(token) % dims for token in encoded.dictionary.to_pylist()],
                np.int64,
            )
            flat_indices = (
                pc.list_parent_indices(token_lists).to_numpy() * dims
                + buckets[encoded.indices.to_numpy()]
            )
            return to_vectors(
                normalize_rows(
                    np.bincount(
                        flat_indices, minlength=len(token_lists) * dims
                    ).reshape(-1, dims)
                )
            )

        embedding = embed_tokens(tokens(null_to_empty(text_column)))
        return df.withColumns(
            {"embedding": embedding, "error": lit(None).cast("string")}
        )


class LengthLimitedEmbedder:
    """Wraps an embedder to reject empty text and text over ``max_chars`` code points, as hosted models do."""

    def __init__(self, embedder: Embedder, max_chars: int = 8000):
        self.model = embedder.model
        self.dims = embedder.dims
        self._embedder = embedder
        self._max_chars = max_chars

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add ``embedding`` or ``error``. Rejected texts are never passed to the wrapped embedder."""
        length = char_length(null_to_empty(text_column))
        length_error = when(length == 0, "empty text").when(
            length > self._max_chars, "text too long"
        )
        masked_df = df.withColumn(
            "_allowed_text", when(length_error.isNull(), col(text_column))
        )
        result_columns = {
            "embedding": when(length_error.isNull(), col("embedding")),
            "error": coalesce(length_error, "error"),
        }
        return (
            self._embedder.embed(masked_df, "_allowed_text")
            .withColumns(result_columns)
            .drop("_allowed_text")
        )
