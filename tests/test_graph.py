"""Tests for connected components, shortest paths and single-linkage clustering.

Results must match naive reference implementations regardless of how the edges are partitioned.
"""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tablescout.operators import graph
from tablescout.search import partitioning, tiles
from tablescout.search.neighbourhoods import group_within_distance
from tablescout.search.space import cosine
from tablescout.session import create_local_dataframe
from tests.support import (
    compute_pairwise_distances,
    make_clustered_vectors,
    collect_sorted_rows,
    make_vectors_df,
)


def compute_reference_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (left, right) for left, right in edges if roots[left] != roots[right]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


@pytest.fixture(params=["one block", "small blocks"])
def blocks(request, monkeypatch, configure):
    if request.param == "small blocks":
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(graph, "EDGES_PER_BLOCK", 50)
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})


@pytest.mark.usefixtures("blocks")
def test_connected_components_on_shuffled_path_ascending_path_and_star(spark):
    shuffled_nodes = np.random.default_rng(0).permutation(200).tolist()
    ascending_edges = [(node, node + 1) for node in range(300, 500)]
    star_edges = [(999, node) for node in range(600, 800)]
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *ascending_edges,
        *star_edges,
        (7000, 7000),
    ]
    components_df = graph.connected_components(
        create_local_dataframe(spark, edges, "node bigint, neighbour bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        compute_reference_components(edges).items()
    )


@pytest.mark.usefixtures("blocks")
def test_shortest_paths_match_breadth_first_search(spark):
    edges = np.random.default_rng(1).integers(60, size=(140, 2)).tolist()
    expected = {3: (1, "b"), 17: (1, "a"), 500: (1, "c")}
    seed_rows = [(node, *label) for node, label in expected.items()]
    seeds_df = create_local_dataframe(
        spark, seed_rows, "node bigint, depth int, origin string"
    )
    while frontier := [
        (source, target)
        for source, target in edges
        if target in expected and source not in expected
    ]:
        candidates = [
            (source, (expected[target][0] + 1, expected[target][1]))
            for source, target in frontier
        ]
        expected |= dict(sorted(candidates, reverse=True))
    edges_df = create_local_dataframe(
        spark, edges, "source bigint, target bigint"
    ).withColumn("scope", lit("all"))
    assert collect_sorted_rows(
        graph.compute_shortest_paths(edges_df, seeds_df)
    ) == sorted((node, *label) for node, label in expected.items())


@pytest.mark.parametrize(("edges_per_block", "most_passes"), [(5000, 1), (500, 13)])
def test_shortest_paths_converge_in_few_passes_on_long_path(
    spark, monkeypatch, edges_per_block, most_passes
):
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", edges_per_block)
    doubling_calls = []
    original_doubled = graph._doubled
    monkeypatch.setattr(
        graph,
        "_doubled",
        lambda jumps: doubling_calls.append(1) or original_doubled(jumps),
    )
    edges_df = spark.range(1, 5000).selectExpr(
        "'all' AS scope", "id + 1 AS source", "id AS target"
    )
    depths_df = graph.compute_shortest_paths(
        edges_df,
        create_local_dataframe(
            spark, [(1, 1, "x")], "node bigint, depth int, origin string"
        ),
    )
    assert collect_sorted_rows(depths_df) == [
        (node, node, "x") for node in range(1, 5001)
    ]
    assert len(doubling_calls) < most_passes


@pytest.mark.parametrize(
    ("rows_per_tile", "lists_per_level"), [(1000, 100), (25, 100), (25, 2)]
)
def test_single_linkage_groups_match_brute_force(
    spark, monkeypatch, rows_per_tile, lists_per_level
):
    monkeypatch.setattr(partitioning, "LISTS_PER_LEVEL", lists_per_level)
    monkeypatch.setattr(tiles, "TILE_BYTES", 0)
    monkeypatch.setattr(tiles, "MIN_TILE_ROWS", rows_per_tile)
    monkeypatch.setattr(partitioning, "ROWS_PER_LIST", 30)
    matrix = make_clustered_vectors(500)
    ids = np.arange(500)
    vectors_df = make_vectors_df(spark, matrix, ids).withColumn(
        "is_small", col("text_id") < 20
    )
    adjacency = (
        compute_pairwise_distances(matrix, matrix, "cosine", 6) <= 0.02
    ) & np.equal.outer(ids < 20, ids < 20)
    expected = compute_reference_components(np.argwhere(adjacency).tolist())
    assert 10 < len(set(expected.values())) < 300
    assert (
        dict(
            collect_sorted_rows(
                group_within_distance(vectors_df, ["is_small"], cosine(8), 0.02),
                "text_id",
                "group_id",
            )
        )
        == expected
    )
