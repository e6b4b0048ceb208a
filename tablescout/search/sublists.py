"""Second-level inverted lists for exact search, used when there are too many centroids for each task to hold.

Within a list, a few vectors are sampled as leaders and each vector is assigned to the nearest one. Leaders stay
in a DataFrame and are compared only with queries that probe their list. A sublist is pruned if its bounding ball,
or the hyperplane between its leader and the query's nearest leader, lies outside the search radius.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, explode

from tablescout.operators.joins import top_n_per_group, union_all
from tablescout.search import partitioning
from tablescout.search.clustering import is_sampled
from tablescout.search.matrices import squared_distances, squared_norms
from tablescout.search.partitioning import Partitioning
from tablescout.search.space import Space
from tablescout.search.tiles import map_tiles, max_tile_rows
from tablescout.session import checkpoint

_MAX_PAIRS_PER_CHUNK = 1 << 20


def partition(
    vectors: DataFrame, space: Space, n_vectors: int
) -> "Partitioning | Sublists":
    """Partition vectors into one or two levels of lists, so that list size does not grow with ``n_vectors``."""
    top_level = Partitioning.fit(vectors, space, n_vectors)
    return (
        top_level
        if n_vectors <= partitioning.ROWS_PER_LIST * partitioning.LISTS_PER_LEVEL
        else Sublists.fit(top_level)
    )


@dataclass(frozen=True, eq=False)
class Sublists:
    """Vectors whose ``list_id`` is their leader's id, and ``leaders`` (list_id, text_id, embedding, radius)."""

    top: Partitioning
    leaders: DataFrame
    lists: DataFrame

    @classmethod
    def fit(cls, top_level: Partitioning) -> "Sublists":
        """Split each list of ``top_level`` into sublists."""
        sampled = top_level.lists.filter(
            is_sampled("text_id", 1 / partitioning.ROWS_PER_LIST, seed=2)
        )
        first_per_list = top_n_per_group(
            top_level.lists, ["list_id"], ["text_id"], 1
        ).drop("rank")
        leaders = checkpoint(
            union_all(sampled, first_per_list)
            .select("list_id", "text_id", "embedding")
            .distinct()
        )
        assignments = checkpoint(
            _find_nearest_leaders(
                top_level.lists.withColumnRenamed("text_id", "question_id"),
                leaders,
                top_level.space,
            )
        )
        radii = assignments.groupBy(col("leader").alias("text_id")).agg(
            F.max("gap").alias("radius")
        )
        lists = top_level.lists.drop("list_id").join(
            assignments.drop("gap").toDF("text_id", "list_id"), "text_id"
        )
        return cls(
            top_level, checkpoint(leaders.join(radii, "text_id")), checkpoint(lists)
        )

    def at_home(self, queries: DataFrame) -> DataFrame:
        """Set ``list_ids`` to each query's most likely sublist. See ``Partitioning.at_home``."""
        nearest = _find_nearest_leaders(
            _explode_list_ids(self.top.at_home(queries)), self.leaders, self.top.space
        )
        return _with_list_ids(queries, nearest)

    def in_reach(self, queries: DataFrame) -> DataFrame:
        """Set ``list_ids`` to all of each query's candidate sublists. See ``Partitioning.in_reach``."""
        candidates = _match_leaders(
            _explode_list_ids(self.top.in_reach(queries)),
            self.leaders,
            self.top.space,
            _select_reachable,
        )
        return _with_list_ids(queries, candidates)


def _explode_list_ids(routed_queries: DataFrame) -> DataFrame:
    return (
        checkpoint(routed_queries)
        .withColumn("list_id", explode("list_ids"))
        .drop("list_ids")
    )


def _with_list_ids(queries: DataFrame, matches: DataFrame) -> DataFrame:
    lists_by_query = matches.groupBy("question_id").agg(
        collect_list("leader").alias("list_ids")
    )
    routed_queries = queries.drop("list_ids").join(
        lists_by_query, "question_id", "left"
    )
    return routed_queries.withColumn("list_ids", coalesce("list_ids", array()))


def _find_nearest_leaders(
    probes: DataFrame, leaders: DataFrame, space: Space
) -> DataFrame:
    return top_n_per_group(
        _match_leaders(probes, leaders, space, _select_nearest),
        ["question_id"],
        ["gap", "leader"],
        1,
    ).drop("rank")


def _match_leaders(
    probes: DataFrame, leaders: DataFrame, space: Space, select_fn: Callable
) -> DataFrame:
    """Return (question_id, leader, gap) for the query-leader pairs that ``select_fn`` selects in each list."""

    def iter_matches(
        visitors: pa.Table, tile_leaders: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        centres = space.points(space.matrix(tile_leaders["embedding"]))
        for batch in visitors.to_batches(
            max(1, _MAX_PAIRS_PER_CHUNK // len(tile_leaders))
        ):
            points = space.points(space.matrix(batch["embedding"]))
            query_rows, leader_rows = select_fn(
                points, centres, space, batch, tile_leaders
            )
            distances = np.sqrt(
                squared_norms(points[query_rows] - centres[leader_rows])
            )
            columns = {
                "question_id": batch["question_id"].take(query_rows),
                "leader": tile_leaders["text_id"].to_numpy()[leader_rows],
            }
            yield pa.record_batch({**columns, "gap": distances})

    def match_tile(visitors: pa.Table, tile_leaders: pa.Table) -> pa.Table:
        return (
            pa.Table.from_batches(iter_matches(visitors, tile_leaders))
            if len(visitors) and len(tile_leaders)
            else pa.table({})
        )

    schema = "question_id bigint, leader bigint, gap double"
    return map_tiles(
        probes,
        leaders,
        ["list_id"],
        ("question_id", "text_id"),
        max_tile_rows(space),
        match_tile,
        schema,
    )


def _select_nearest(points: np.ndarray, centres: np.ndarray, *_) -> tuple:
    return np.arange(len(points)), squared_distances(points, centres).argmin(axis=1)


def _select_reachable(
    points: np.ndarray,
    centres: np.ndarray,
    space: Space,
    visitors: pa.RecordBatch,
    leaders: pa.Table,
) -> tuple:
    sq_distances = squared_distances(points, centres)
    sublist_radii = leaders["radius"].to_numpy()
    search_radii = np.sqrt(space.squared_reach(visitors["within"].to_numpy()))[:, None]
    tolerance = (
        1e-9
        * (
            squared_norms(points).max()
            + squared_norms(centres).max()
            + sublist_radii.max() ** 2
        )
        + 1e-300
    )
    leader_distances = np.sqrt(
        squared_distances(centres[sq_distances.argmin(axis=1)], centres) + tolerance
    )
    pruned_by_hyperplane = (
        sq_distances - sq_distances.min(axis=1, keepdims=True) - tolerance
        > 2 * leader_distances * search_radii
    )
    return np.nonzero(
        (sq_distances - tolerance <= (sublist_radii + search_radii) ** 2)
        & ~pruned_by_hyperplane
    )
