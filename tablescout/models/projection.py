"""PCA dimensionality reduction for embeddings that exceed an index's dimension limit."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tablescout.schemas import VECTOR
from tablescout.search.matrices import reduce_batches, to_matrix, to_vectors

_SAVED_SCHEMA = "element int, mean double, directions array<double>"


@dataclass(frozen=True, eq=False)
class Projection:
    """A PCA projection: the mean used for centering and a matrix whose columns are the orthonormal components."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dims: int, reduced_dims: int) -> "Projection":
        """Compute the top ``reduced_dims`` principal components in a single pass over the vectors."""
        if not 0 < reduced_dims <= dims:
            raise ValueError(f"reduced_dims must lie between 1 and {dims}")

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.column_stack(
                [to_matrix(batch["embedding"], dims), np.ones(batch.num_rows)]
            )
            return augmented.T @ augmented

        gram_matrix = reduce_batches(
            vectors.select("embedding"), compute_gram_matrix, (dims + 1, dims + 1)
        )
        moments = gram_matrix / max(1.0, gram_matrix[-1, -1])
        mean = moments[-1, :-1]
        eigenvectors_asc = np.linalg.eigh(
            moments[:-1, :-1] - np.outer(mean, mean)
        ).eigenvectors
        return cls(mean, eigenvectors_asc[:, ::-1][:, :reduced_dims])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Projection":
        """Load a saved projection, stored as one row per input dimension."""
        table = (
            spark.read.schema(_SAVED_SCHEMA).parquet(path).toArrow().sort_by("element")
        )
        return cls(table["mean"].to_numpy(), np.stack(table["directions"].to_numpy()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the projection to a new directory, so that it can also be applied to question embeddings."""
        columns = [
            np.arange(len(self.mean), dtype=np.int32),
            self.mean,
            to_vectors(self.directions, np.float64),
        ]
        spark.createDataFrame(
            pa.table(columns, ["element", "mean", "directions"]), _SAVED_SCHEMA
        ).write.parquet(path)

    def apply(self, vectors: Column | str = "embedding") -> Column:
        """Project the vectors onto the principal components."""
        mean, components = self.mean, self.directions

        @arrow_udf(VECTOR)
        def project(embeddings: pa.Array) -> pa.Array:
            return to_vectors((to_matrix(embeddings, len(mean)) - mean) @ components)

        return project(vectors)
