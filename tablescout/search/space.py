"""Distance metrics for vector search."""

from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
import pyarrow as pa

from tablescout.search.matrices import squared_norms, to_matrix, normalize_rows


@dataclass(frozen=True)
class Space:
    """A ``dims``-dimensional vector space with Euclidean or cosine distance (1 minus cosine similarity).

    If ``decimals`` is set, distances are rounded before comparison, so that near-equal ones tie
    and the lower id wins on every machine. Cosine distance is undefined for zero vectors: filter
    them out with ``is_nonzero``.
    """

    dims: int
    metric: Literal["euclidean", "cosine"] = "euclidean"
    decimals: int | None = None

    def __post_init__(self) -> None:
        if self.metric not in ("euclidean", "cosine"):
            raise ValueError(f"Unknown metric {self.metric!r}")

    def unrounded(self) -> "Space":
        """Return a copy of this space with rounding disabled."""
        return replace(self, decimals=None)

    def rows_in(self, n_bytes: int) -> int:
        """Return the number of float32 vectors that fit in ``n_bytes``."""
        return n_bytes // (4 * self.dims)

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert an Arrow column of vectors to a NumPy matrix."""
        return to_matrix(vectors, self.dims)

    def points(self, matrix: np.ndarray) -> np.ndarray:
        """Convert to float64, normalizing for cosine so that Euclidean distance gives the same ranking."""
        return (
            normalize_rows(matrix)
            if self.metric == "cosine"
            else matrix.astype(np.float64)
        )

    def distance(self, left_points: np.ndarray, right_points: np.ndarray) -> np.ndarray:
        """Compute the row-wise distance between two arrays of points."""
        sq_distance = squared_norms(left_points - right_points)
        distance = sq_distance / 2 if self.metric == "cosine" else np.sqrt(sq_distance)
        if self.decimals is None:
            return distance
        return np.floor(distance * 10.0**self.decimals + 0.5) / 10.0**self.decimals

    def squared_reach(self, distance: np.ndarray | float) -> np.ndarray | float:
        """Return an upper bound on the squared Euclidean distance between points at most ``distance`` apart."""
        upper_bound = (
            distance if self.decimals is None else distance + 0.51 / 10.0**self.decimals
        )
        return 2 * upper_bound if self.metric == "cosine" else upper_bound * upper_bound


def euclidean(dims: int, decimals: int | None = None) -> Space:
    """Return a Euclidean distance space, used at query time."""
    return Space(dims, "euclidean", decimals)


def cosine(dims: int, decimals: int | None = 6) -> Space:
    """Return a cosine distance space, used to build the index."""
    return Space(dims, "cosine", decimals)
