"""Partition vectors into inverted lists so that an exact search can prune most of them.

Each pair of centroids defines a separating hyperplane, and each list has a margin (clearance) from it. A point
on the opposite side is at least its own distance to the hyperplane, plus that margin, from every vector in the
list (Ramaswamy and Rose, 2011). Margins are computed from the data, so the bound holds for any centroids.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf

from tablescout.search.clustering import Centroids, assign_lists, is_sampled, k_means
from tablescout.search.matrices import (
    reduce_batches,
    squared_distances,
    squared_norms,
    to_lists,
)
from tablescout.search.space import Space
from tablescout.session import checkpoint

ROWS_PER_LIST = 8192
# Every task holds a clearance for each pair of lists. Beyond this many lists, ``Sublists`` adds a second level.
LISTS_PER_LEVEL = 2048

_TRAINING_ROWS_PER_LIST = 512
_PAIRS_AT_ONCE = 1 << 20


@dataclass(frozen=True, eq=False)
class Partitioning:
    """Vectors partitioned into inverted lists by ``list_id``.

    Every vector in list a is closer to centroid a than to centroid b by at least ``clearance[a, b]``,
    in squared distance.
    """

    space: Space
    centroids: Centroids
    lists: DataFrame
    clearance: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, space: Space, n_vectors: int) -> "Partitioning":
        """Cluster the vectors into lists and checkpoint them. ``n_vectors`` determines the number of lists."""
        n_lists = min(LISTS_PER_LEVEL, max(1, math.ceil(n_vectors / ROWS_PER_LIST)))
        # Centroids affect only pruning efficiency, so training on a sample is enough.
        sample_fraction = _TRAINING_ROWS_PER_LIST * n_lists / max(1, n_vectors)
        sample = checkpoint(
            vectors.filter(is_sampled("text_id", sample_fraction, seed=1)).select(
                "text_id", "embedding"
            )
        )
        centroids = k_means(
            sample, "text_id", n_lists, space.unrounded(), passes=2
        ).means
        lists = checkpoint(assign_lists(vectors, centroids).drop("distance"))
        shape = (len(centroids), len(centroids))

        def compute_batch_clearance(batch: pa.RecordBatch) -> np.ndarray:
            points = space.points(space.matrix(batch["embedding"]))
            list_ids = batch["list_id"].to_numpy()
            batch_clearance = np.full(shape, np.inf)
            for list_id in np.unique(list_ids):
                sq_distances = squared_distances(
                    points[list_ids == list_id], centroids.vectors
                )
                batch_clearance[list_id] = _excess_lower_bound(
                    sq_distances, sq_distances[:, [list_id]], centroids
                ).min(axis=0)
            return batch_clearance

        clearance = reduce_batches(
            lists.select("list_id", "embedding"),
            compute_batch_clearance,
            shape,
            np.minimum,
            np.inf,
        )
        return cls(space, centroids, lists, clearance)

    def at_home(self, questions: DataFrame) -> DataFrame:
        """Set ``list_ids`` to the single list most likely to contain each query's nearest neighbours."""
        return questions.withColumn(
            "list_ids", self.centroids.nearest_lists()["list_id"]
        )

    def in_reach(self, questions: DataFrame) -> DataFrame:
        """Set ``list_ids`` to all lists that could contain a vector inside each query's ``within`` radius."""
        space = self.space
        centroids = self.centroids
        clearance_transposed = np.ascontiguousarray(self.clearance.T)
        if not len(centroids):
            return questions.withColumn("list_ids", array().cast("array<bigint>"))

        def compute_candidate_mask(
            vectors: np.ndarray, radii: np.ndarray
        ) -> np.ndarray:
            sq_distances = squared_distances(space.points(vectors), centroids.vectors)
            nearest_list = sq_distances.argmin(axis=1)
            centroid_sq_distances = squared_distances(
                centroids.vectors[nearest_list], centroids.vectors
            ) + _rounding_tolerance(centroids)
            margin = (
                _excess_lower_bound(
                    sq_distances, sq_distances.min(axis=1, keepdims=True), centroids
                )
                + clearance_transposed[nearest_list]
            )
            return margin <= 2 * np.sqrt(
                centroid_sq_distances * space.squared_reach(radii)[:, None]
            )

        @arrow_udf("array<bigint>")
        def find_candidate_lists(embeddings: pa.Array, radii: pa.Array) -> pa.Array:
            n_chunks = 1 + len(embeddings) * len(centroids) // _PAIRS_AT_ONCE
            chunks = (
                np.array_split(values, n_chunks)
                for values in (space.matrix(embeddings), radii.to_numpy())
            )
            rows, list_ids = np.nonzero(
                np.concatenate(list(map(compute_candidate_mask, *chunks)))
            )
            return to_lists(rows, pa.array(list_ids), len(embeddings))

        return questions.withColumn(
            "list_ids", find_candidate_lists("embedding", "within")
        )


def _rounding_tolerance(centroids: Centroids) -> float:
    return 1e-9 * squared_norms(centroids.vectors).max() + 1e-300


def _excess_lower_bound(
    sq_distances: np.ndarray, own: np.ndarray, centroids: Centroids
) -> np.ndarray:
    """Return a lower bound on ``sq_distances - own`` that allows for floating-point error."""
    return sq_distances - own - 1e-9 * own - _rounding_tolerance(centroids)
