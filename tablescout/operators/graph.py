"""Connected components and shortest paths.

Both algorithms process bounded blocks of edges locally in each task and merge the results in Spark,
so a long path needs far fewer iterations than it has edges. Node ids are bigints or strings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, pmod, struct, xxhash64

from tablescout.operators.joins import null_safe_join, union_all
from tablescout.search.matrices import expand_counts
from tablescout.session import checkpoint

EDGES_PER_BLOCK = 500_000

_LONGEST_JUMP = 1 << 24


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on node indices and return each node's smallest root after adding edges (left, right)."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the edges (node, neighbour) in both directions."""
    edges = edges.select("node", "neighbour")
    return union_all(edges, edges.toDF("neighbour", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for edges (node, neighbour), where ``root`` is the component's smallest node."""
    schema = edges.select("node", col("neighbour").alias("root")).schema
    return merge_components(
        symmetrize_edges(edges)
        .orderBy("node", "neighbour")
        .mapInArrow(_label_blocks, schema)
    )


def merge_components(partial_components: DataFrame) -> DataFrame:
    """Merge partial components (node, root), which may share nodes, into complete components.

    Shared nodes connect the partial roots into a smaller, contracted graph that is solved recursively
    (Łącki, Mirrokni and Włodarczyk, 2018).
    """
    partial_components = checkpoint(partial_components)
    min_roots = partial_components.groupBy("node").agg(F.min("root").alias("lowest"))
    root_edges = null_safe_join(
        partial_components, min_roots, ["node"], "inner"
    ).filter(col("root") != col("lowest"))
    root_edges = checkpoint(
        root_edges.select(
            col("root").alias("node"), col("lowest").alias("neighbour")
        ).distinct()
    )
    if not (n_root_edges := root_edges.count()):
        return min_roots.withColumnRenamed("lowest", "root")
    if n_root_edges <= EDGES_PER_BLOCK:
        roots = root_edges.repartition(1).mapInArrow(
            _label_blocks, root_edges.toDF("node", "root").schema
        )
    else:
        roots = connected_components(root_edges)
    merged = null_safe_join(
        min_roots, roots.withColumnRenamed("node", "lowest"), ["lowest"]
    )
    return merged.select("node", coalesce("root", "lowest").alias("root"))


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_components(edges: pa.RecordBatch) -> pa.RecordBatch:
        nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
        left, right = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(union_roots(np.arange(len(nodes)), left, right)),
            }
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_BLOCK:
            yield label_components(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield label_components(pa.concat_batches(buffer))


def compute_shortest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Propagate the labels (node, depth, origin) in ``starts`` backwards along edges (scope, source, target).

    A source gets the minimum depth of its targets plus one, and inherits that target's origin. Ties go
    to the smallest origin. Edges must not cross scopes. A ``scope`` that fits in one block is solved in
    one iteration. Larger scopes also use pointer jumping, doubling the jump length on each iteration.
    """
    label = struct("depth", "origin")

    def select_min_labels(labels: DataFrame) -> DataFrame:
        return (
            labels.groupBy("node")
            .agg(F.min(label).alias("label"))
            .select("node", "label.*")
        )

    def with_label(df: DataFrame, labels: DataFrame, endpoint: str) -> DataFrame:
        return null_safe_join(
            df,
            labels.select(
                col("node").alias(endpoint), label.alias(f"{endpoint}_label")
            ),
            [endpoint],
        )

    block_counts = edges.groupBy("scope").agg(
        ceil(count("*") / EDGES_PER_BLOCK).alias("n_blocks")
    )
    block_id = pmod(xxhash64("source", "target"), col("n_blocks"))
    edges = null_safe_join(edges, block_counts, ["scope"]).withColumn("block", block_id)
    labels, jumps, hops = select_min_labels(starts), None, 1
    while True:
        edge_blocks = with_label(edges, labels, "target").groupBy("scope", "block")
        labels = checkpoint(
            select_min_labels(
                union_all(
                    labels, edge_blocks.applyInArrow(_bfs_within_block, labels.schema)
                )
            )
        )

        candidate = col("target_label").withField(
            "depth", col("target_label.depth") + 1
        )
        improves_label = candidate.isNotNull() & (
            col("source_label").isNull() | (candidate < col("source_label"))
        )
        multi_block_edges = edges.filter(col("n_blocks") > 1)
        relaxable_edges = with_label(
            with_label(multi_block_edges, labels, "target"), labels, "source"
        ).filter(improves_label)
        edges = checkpoint(
            null_safe_join(
                multi_block_edges,
                relaxable_edges.select("scope").distinct(),
                ["scope"],
                "left_semi",
            )
        )
        if edges.isEmpty():
            return labels

        if hops < _LONGEST_JUMP:
            jumps = checkpoint(
                _doubled(
                    _select_lowest_in_degree_edges(edges) if jumps is None else jumps
                )
            )
            hops = 2 * hops
        jump_labels = null_safe_join(
            jumps, labels.withColumnRenamed("node", "target"), ["target"], "inner"
        )
        jump_labels = jump_labels.select(
            col("source").alias("node"), (col("depth") + hops).alias("depth"), "origin"
        )
        labels = select_min_labels(union_all(labels, jump_labels))


def _select_lowest_in_degree_edges(edges: DataFrame) -> DataFrame:
    """Keep each source's edge to the target with the lowest in-degree, since long paths avoid hubs."""
    with_in_degree = null_safe_join(edges, edges.groupBy("target").count(), ["target"])
    return with_in_degree.groupBy("source").agg(
        F.min(struct("count", "target"))["target"].alias("target")
    )


def _doubled(jumps: DataFrame) -> DataFrame:
    return null_safe_join(
        jumps.toDF("source", "via"), jumps.toDF("via", "target"), ["via"], "inner"
    ).drop("via")


def _bfs_within_block(edges: pa.Table) -> pa.Table:
    """Run a breadth-first search within one block, starting from the labeled targets."""
    nodes = pc.unique(pa.chunked_array(edges["source"].chunks + edges["target"].chunks))
    sources, targets = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("source", "target")
    )
    has_label = edges["target_label"].is_valid().to_numpy()
    depths, origins = edges["target_label"].drop_null().flatten()
    unique_origins = pc.unique(origins).sort()
    # Encode each label as a single integer that sorts by depth, then by origin.
    stride = max(len(unique_origins), 1)
    unreached = np.iinfo(np.int64).max
    labels = np.full(len(nodes), unreached)
    labels[targets[has_label]] = (
        depths.to_numpy().astype(np.int64) * stride
        + pc.index_in(origins, unique_origins).to_numpy()
    )

    in_degrees = np.bincount(targets, minlength=len(nodes))
    sources_by_target = sources[np.argsort(targets)]
    start_offsets = in_degrees.cumsum() - in_degrees
    frontier = np.flatnonzero(labels < unreached)
    while len(frontier):
        frontier_idx, offset = expand_counts(in_degrees[frontier])
        neighbours = sources_by_target[start_offsets[frontier][frontier_idx] + offset]
        candidates = labels[frontier][frontier_idx] + stride
        frontier = np.unique(neighbours[candidates < labels[neighbours]])
        np.minimum.at(labels, neighbours, candidates)
    reached = np.flatnonzero(labels < unreached)
    depth, origin_idx = np.divmod(labels[reached], stride)
    return pa.table(
        {
            "node": nodes.take(reached),
            "depth": pa.array(depth, depths.type),
            "origin": unique_origins.take(origin_idx),
        }
    )
