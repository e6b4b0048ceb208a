"""Single-linkage clustering of vectors with a distance threshold."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from tablescout.functions.vectors import fingerprint
from tablescout.operators.graph import union_roots, merge_components
from tablescout.operators.joins import null_safe_join, top_n_per_group, union_all
from tablescout.search.partitioning import Partitioning
from tablescout.search.shortlists import build_screening_terms
from tablescout.search.space import Space
from tablescout.search.sublists import Sublists, partition
from tablescout.search.tiles import map_tiles, max_tile_rows
from tablescout.session import checkpoint

_SCREENING_CHUNK_ROWS = 256
_DISTANCE_CHUNK_VALUES = 1 << 20


def group_within_distance(
    vectors: DataFrame, keys: Sequence[str], space: Space, max_distance: float
) -> DataFrame:
    """Add ``group_id``: the lowest ``text_id`` in the row's connected component.

    Two rows share an edge if they have equal ``keys`` and are at most ``max_distance`` apart. The result
    is exact. Vectors are deduplicated first, and each task emits components rather than edges, so the
    output grows with the number of vectors rather than pairs. A key with too many vectors for one task
    is partitioned into inverted lists, and only lists that could be within range are compared.
    """

    def cluster_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return _find_tile_components(left, right, space, max_distance)

    def find_partial_components(
        left: DataFrame, right: DataFrame, tile_keys: Sequence[str]
    ) -> DataFrame:
        left, right = (
            side.select(*tile_keys, "text_id", "embedding") for side in (left, right)
        )
        ids = ("text_id", "text_id")
        schema = "node bigint, root bigint"
        return map_tiles(
            left, right, tile_keys, ids, max_tile_rows(space), cluster_tile, schema
        )

    vectors = vectors.withColumn("fingerprint", fingerprint())
    dedup_keys = [*keys, "fingerprint"]
    points = checkpoint(
        top_n_per_group(vectors, dedup_keys, ["text_id"], 1).select(
            *dedup_keys, "text_id", "embedding"
        )
    )
    skewed_keys = (
        points.groupBy(*keys).count().filter(col("count") > max_tile_rows(space))
    )
    if max_key_count := skewed_keys.agg(F.max("count")).first()[0]:
        unskewed_points = null_safe_join(points, skewed_keys, keys, "left_anti")
        partitioning = partition(
            null_safe_join(points, skewed_keys, keys, "left_semi"), space, max_key_count
        )
        skewed_components = find_partial_components(
            _replicate_to_candidate_lists(partitioning, max_distance),
            partitioning.lists,
            [*keys, "list_id"],
        )
        components = union_all(
            find_partial_components(unskewed_points, unskewed_points, keys),
            skewed_components,
        )
    else:
        components = find_partial_components(points, points, keys)

    groups = points.withColumnRenamed("text_id", "node").join(
        merge_components(components), "node", "left"
    )
    groups = groups.select(*dedup_keys, coalesce("root", "node").alias("group_id"))
    return null_safe_join(vectors, groups, dedup_keys).drop("fingerprint")


def _replicate_to_candidate_lists(
    partitioning: Partitioning | Sublists, max_distance: float
) -> DataFrame:
    """Replicate each point to its candidate lists. Edges are symmetric, so lists with a lower id are skipped."""
    points = partitioning.lists.withColumnRenamed("list_id", "home")
    queries = points.withColumns(
        {"question_id": col("text_id"), "within": lit(float(max_distance))}
    )
    points = checkpoint(partitioning.in_reach(queries))
    return points.withColumn("list_id", explode("list_ids")).filter(
        col("list_id") >= col("home")
    )


def _find_tile_components(
    left: pa.Table, right: pa.Table, space: Space, max_distance: float
) -> pa.Table:
    """Return (node, root) rows for the tile's connected components, excluding singletons."""
    left_ids = left["text_id"].to_numpy()
    right_ids = right["text_id"].to_numpy()
    nodes = np.union1d(left_ids, right_ids)
    left_nodes = np.searchsorted(nodes, left_ids)
    right_nodes = np.searchsorted(nodes, right_ids)
    left_points, right_points = (
        space.points(space.matrix(side["embedding"])) for side in (left, right)
    )
    left_terms = build_screening_terms(left_points, as_questions=True)
    right_terms = build_screening_terms(right_points, as_questions=False)

    roots = np.arange(len(nodes))
    pairs_per_chunk = _DISTANCE_CHUNK_VALUES // space.dims
    for start in range(0, len(left), _SCREENING_CHUNK_ROWS):
        is_candidate = left_terms[
            start : start + _SCREENING_CHUNK_ROWS
        ] @ right_terms.T <= space.squared_reach(max_distance)
        i, j = np.divmod(np.flatnonzero(is_candidate), len(right))
        i += start
        # In a dense cluster most pairs are already connected, so their exact distances can be skipped.
        while (disconnected := roots[left_nodes[i]] != roots[right_nodes[j]]).any():
            (chunk_i, i), (chunk_j, j) = np.split(
                i[disconnected], [pairs_per_chunk]
            ), np.split(j[disconnected], [pairs_per_chunk])
            is_edge = (
                space.distance(left_points[chunk_i], right_points[chunk_j])
                <= max_distance
            )
            roots = union_roots(
                roots, left_nodes[chunk_i[is_edge]], right_nodes[chunk_j[is_edge]]
            )
    in_group = np.bincount(roots)[roots] > 1
    return pa.table({"node": nodes[in_group], "root": nodes[roots[in_group]]})
