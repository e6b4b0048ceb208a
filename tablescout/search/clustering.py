"""Centroids and k-means.

The index needs features that MLlib's KMeans lacks: warm starts from given centroids, stable list ids,
and deterministic tie-breaking by lowest id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, lit, log, pmod, xxhash64
from pyspark.sql.types import ArrayType, DoubleType

from tablescout.schemas import BIGINT, record
from tablescout.search.matrices import (
    DistinctRows,
    reduce_batches,
    squared_norms,
    rows_to_bytes,
    to_lists,
    to_vectors,
)
from tablescout.search.shortlists import Hits, TopKAccumulator
from tablescout.search.space import Space
from tablescout.session import cached, collect_bounded

CENTROID_SCHEMA = record(list_id=BIGINT, centroid=ArrayType(DoubleType()))
# Centroids are serialized to every task, so their total size (measured as floats) is capped.
MAX_CENTROID_BYTES = 64 << 20

_SEEDING_ROUNDS = 2
_CANDIDATES_PER_CENTROID = 3


@dataclass(frozen=True, eq=False)
class Centroids:
    """One centroid per inverted list, sorted by ascending ``list_id``."""

    space: Space
    list_ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def collect(cls, centroids: DataFrame, space: Space) -> "Centroids":
        """Collect (list_id, centroid) rows to the driver. Raises if they exceed ``MAX_CENTROID_BYTES``."""
        table = collect_bounded(
            centroids.select(*CENTROID_SCHEMA.names), space.rows_in(MAX_CENTROID_BYTES)
        )
        if table is None:
            raise ValueError(
                f"At most {space.rows_in(MAX_CENTROID_BYTES)} centroids of this length are supported"
            )
        table = table.sort_by("list_id")
        return cls(
            space,
            table["list_id"].to_numpy(),
            space.matrix(table["centroid"]).astype(np.float64),
        )

    def __len__(self) -> int:
        return len(self.list_ids)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a (list_id, centroid) DataFrame."""
        table = pa.table(
            {"list_id": self.list_ids, "centroid": to_vectors(self.vectors, np.float64)}
        )
        return spark.createDataFrame(table, CENTROID_SCHEMA)

    def nearest(self, vectors: np.ndarray, probes: int = 1) -> Hits:
        """Return each vector's ``probes`` nearest lists, ordered by distance and then ``list_id``."""
        accumulator = TopKAccumulator(
            self.space, vectors, np.full(len(vectors), probes)
        )
        accumulator.add(self.vectors, self.list_ids)
        return Hits.join(accumulator.drain())

    def nearest_lists(self, probes: int = 1, embedding: str = "embedding") -> Column:
        """Return the ``probes`` nearest lists as an array column of (list_id, distance) structs."""

        @arrow_udf("array<struct<list_id: bigint, distance: double>>")
        def nearest_lists(embeddings: pa.Array) -> pa.Array:
            hits = self.nearest(self.space.matrix(embeddings), probes)
            lists = pa.StructArray.from_arrays(
                [hits.id, hits.distance], ["list_id", "distance"]
            )
            return to_lists(hits.question, lists, len(embeddings))

        return nearest_lists(embedding)


def assign_lists(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``list_id`` of the centroid nearest each row's embedding, and the ``distance`` to it."""
    return df.select("*", inline(centroids.nearest_lists()))


def is_sampled(column: str, fraction: float, seed: int) -> Column:
    """Return a predicate that hash-samples a ``fraction`` of a column's values, stable across runs and retries."""
    return xxhash64(column, lit(seed)) / 2.0**64 + 0.5 <= fraction


def _pack_vector_blocks(
    vectors: DataFrame, space: Space, id_column: str | None = None
) -> DataFrame:
    """Pack each Arrow batch into one row of distinct vectors and their counts, which is cheap to cache and scan.

    With an ``id_column``, each row gets an exponentially distributed sampling key per seeding round, and
    ``waits`` holds the minimum over each vector's duplicates. The keys are independent of partitioning.
    """
    rounds = range(_SEEDING_ROUNDS if id_column else 0)
    uniform_draws = (
        (pmod(xxhash64(id_column, lit(n)), 1 << 52) + 0.5) / (1 << 52) for n in rounds
    )
    key_columns = [
        (-log(draw)).alias(f"wait_{n}") for n, draw in enumerate(uniform_draws)
    ]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for embeddings, *sample_keys in (batch.columns for batch in batches):
            deduped = DistinctRows(space.matrix(embeddings).astype(np.float32))
            min_keys = np.array(
                [
                    np.minimum.reduceat(keys.to_numpy()[deduped.order], deduped.starts)
                    for keys in sample_keys
                ]
            )
            columns = {
                "vectors": deduped.distinct,
                "counts": deduped.counts,
                "waits": min_keys,
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in columns.items()}
            )

    return vectors.select("embedding", *key_columns).mapInArrow(
        pack, "vectors binary, counts binary, waits binary"
    )


def _init_centroids(blocks: DataFrame, k: int, space: Space) -> Centroids:
    """Choose ``k`` distinct initial centroids by k-means|| over all rows, or all distinct points if there are fewer.

    Each round samples candidates in proportion to their squared distance from the existing ones. The
    candidates are then weighted by cluster size and reduced to ``k`` (Bahmani et al., 2012).
    """
    points = np.empty((0, space.dims), np.float32)
    candidates = Centroids(space, np.arange(0), points)
    for round_index in range(_SEEDING_ROUNDS):
        sampled = _sample_candidates(
            blocks, candidates, round_index, _CANDIDATES_PER_CENTROID * k
        )
        points = DistinctRows(np.concatenate([points, sampled])).distinct
        candidates = Centroids(space, np.arange(len(points)), space.points(points))
        if len(points) <= k:
            return candidates
    weights = np.maximum(_run_lloyd_pass(blocks, candidates).sizes, 1)
    return Centroids(
        space,
        np.arange(k),
        _greedy_kmeans_plus_plus(
            candidates.vectors, weights, k, np.random.default_rng(0)
        ),
    )


def _sample_candidates(
    blocks: DataFrame, centroids: Centroids, round_index: int, wanted: int
) -> np.ndarray:
    """Sample up to ``wanted`` distinct points, weighted by squared distance from ``centroids``.

    Each point's sampling key is divided by its weight, and the points with the smallest results are selected.
    """
    space = centroids.space

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_vectors, packed_keys in zip(batch["vectors"], batch["waits"]):
                vectors = np.frombuffer(packed_vectors.as_buffer(), np.float32).reshape(
                    -1, space.dims
                )
                keys = (
                    np.frombuffer(packed_keys.as_buffer())
                    .reshape(-1, len(vectors))[round_index]
                    .copy()
                )
                hits = centroids.nearest(vectors)
                keys[hits.question] /= space.squared_reach(hits.distance) + 1e-200
                # Adding 0 normalizes negative zeros, so that equivalent points are also bytewise equal.
                deduped = DistinctRows(
                    space.points(vectors).astype(np.float32) + np.float32(0), keys
                )
                keys = keys[deduped.order[deduped.starts]]
                selected = np.argsort(keys)[:wanted]
                yield pa.record_batch(
                    {
                        "point": rows_to_bytes(deduped.distinct[selected]).cast(
                            "binary"
                        ),
                        "time": keys[selected],
                    }
                )

    block_samples = blocks.mapInArrow(sample_partition, "point binary, time double")
    sampled = (
        block_samples.groupBy("point")
        .agg(F.min("time").alias("time"))
        .orderBy("time", "point")
        .limit(wanted)
    )
    return np.frombuffer(
        b"".join(row.point for row in sampled.collect()), np.float32
    ).reshape(-1, space.dims)


def _greedy_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) over distinct weighted points."""
    if len(points) <= k:
        return points
    norms = squared_norms(points)
    selected = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_distances = squared_norms(points - points[selected])
    while len(selected) < k:
        sampling_weights = weights * np.maximum(min_sq_distances, 1e-300)
        sampling_weights[selected] = 0
        trials = rng.choice(
            len(points),
            2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_sq_distances = np.minimum(
            min_sq_distances,
            norms[trials, None] + norms - 2 * points[trials] @ points.T,
        )
        best = (trial_sq_distances @ weights).argmin()
        selected.append(trials[best])
        min_sq_distances = trial_sq_distances[best]
    return points[selected]


@dataclass(frozen=True, eq=False)
class Clustering:
    """Result of one Lloyd iteration: the input ``centroids`` and the resulting cluster ``sizes`` and ``means``."""

    centroids: Centroids
    sizes: np.ndarray
    means: Centroids


def _iter_lloyd_passes(
    blocks: DataFrame, centroids: Centroids, passes: int
) -> Iterator[Clustering]:
    """Yield up to ``passes`` iterations of Lloyd's algorithm, stopping early on convergence."""
    for _ in range(passes):
        step = _run_lloyd_pass(blocks, centroids)
        yield step
        if np.array_equal(step.means.vectors, centroids.vectors):
            return
        centroids = step.means


def _run_lloyd_pass(blocks: DataFrame, centroids: Centroids) -> Clustering:
    space = centroids.space
    shape = (len(centroids), centroids.space.dims + 1)

    def compute_sums_and_sizes(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros(shape)
        for packed_vectors, counts in zip(batch["vectors"], batch["counts"]):
            vectors = np.frombuffer(packed_vectors.as_buffer(), np.float32).reshape(
                -1, space.dims
            )
            hits = centroids.nearest(vectors)
            list_indices = np.searchsorted(centroids.list_ids, hits.id)
            weights = np.frombuffer(counts.as_buffer(), np.int64)[hits.question]
            terms = (*(space.points(vectors)[hits.question].T * weights), weights)
            totals += np.column_stack(
                [np.bincount(list_indices, term, len(centroids)) for term in terms]
            )
        return totals

    totals = reduce_batches(blocks, compute_sums_and_sizes, shape)
    sums = totals[:, :-1]
    sizes = totals[:, -1].astype(np.int64)
    # Leave a centroid unchanged if its list is empty or, for cosine distance, its mean is the zero vector.
    update_mask = sums.any(axis=1) if space.metric == "cosine" else sizes > 0
    means = centroids.vectors.copy()
    means[update_mask] = space.points(sums[update_mask] / sizes[update_mask, None])
    return Clustering(centroids, sizes, replace(centroids, vectors=means))


def refine_centroids(
    vectors: DataFrame, centroids: Centroids, passes: int
) -> Centroids:
    """Return the centroids after up to ``passes`` iterations of Lloyd's algorithm over all vectors."""
    with cached(_pack_vector_blocks(vectors, centroids.space)) as blocks:
        for step in _iter_lloyd_passes(blocks, centroids, passes):
            centroids = step.means
    return centroids


def k_means(
    vectors: DataFrame, id_column: str, k: int, space: Space, passes: int = 6
) -> Clustering:
    """Cluster all vectors into ``k`` non-empty lists, or one per distinct point if there are fewer."""
    if not 0 < k <= space.rows_in(MAX_CENTROID_BYTES):
        raise ValueError(
            f"k must lie between 1 and {space.rows_in(MAX_CENTROID_BYTES)}"
        )
    best = None
    with cached(_pack_vector_blocks(vectors, space, id_column)) as blocks:
        for step in _iter_lloyd_passes(
            blocks, _init_centroids(blocks, k, space), passes
        ):
            # Initial centroids are data points, so the first pass has no empty lists; later passes might.
            if best is None or step.sizes.all():
                best = step
    return best
