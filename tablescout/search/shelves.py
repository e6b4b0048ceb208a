"""Cogroup queries with the inverted lists they probe, using buckets of lists (the ``shelf`` column).

An exact search may probe most lists. Each query is shuffled once per bucket rather than once per list,
and the task then iterates over the lists in its bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, pmod

from tablescout.search.matrices import to_lists
from tablescout.search.space import Space
from tablescout.search.tiles import map_tiles, max_tile_rows

TILES_PER_BUCKET = 4
# List sizes are skewed and an oversized bucket gets split, so leave headroom in each bucket.
_FILL_FACTOR = 0.75


def cogroup_by_list(
    queries: DataFrame,
    lists: DataFrame,
    n_vectors: int,
    space: Space,
    search_fn: Callable[[list[pa.RecordBatch], pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``search_fn`` with vectors of one ``list_id`` and the queries whose ``list_ids`` contain it.

    Each such (query, vector) pair appears in exactly one call.
    """
    max_rows = max_tile_rows(space, TILES_PER_BUCKET)
    n_buckets = max(
        queries.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_vectors / max_rows / _FILL_FACTOR),
    )

    def iter_result_batches(
        bucket_queries: pa.Table, vectors: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        # Sort by last_id so that adjacent queries have similar cutoffs and can skip higher ids together.
        bucket_queries = (
            bucket_queries.sort_by("last_id")
            if "last_id" in bucket_queries.column_names
            else bucket_queries
        ).combine_chunks()
        vectors = vectors.combine_chunks()
        probe_ids = bucket_queries["list_ids"].combine_chunks()
        vector_rows_by_list = group_rows_by_list(
            vectors["list_id"], np.arange(len(vectors))
        )
        for list_id, query_rows in group_rows_by_list(
            probe_ids.flatten(), pc.list_parent_indices(probe_ids)
        ).items():
            if list_id in vector_rows_by_list:
                yield from search_fn(
                    vectors.take(vector_rows_by_list[list_id]).to_batches(),
                    bucket_queries.drop(["list_ids"]).take(query_rows),
                )

    def search_bucket(bucket_queries: pa.Table, vectors: pa.Table) -> pa.Table:
        batches = (
            list(iter_result_batches(bucket_queries, vectors))
            if len(bucket_queries) and len(vectors)
            else []
        )
        return (
            pa.Table.from_batches(batches).combine_chunks() if batches else pa.table({})
        )

    probes = queries.select(
        *queries.drop("list_ids").columns, inline(_group_lists_by_bucket(n_buckets))
    )
    bucketed_lists = lists.withColumn(
        "shelf", pmod(col("list_id").cast("bigint"), n_buckets)
    )
    return map_tiles(
        probes,
        bucketed_lists,
        ["shelf"],
        ("question_id", "text_id"),
        max_rows,
        search_bucket,
        schema,
    )


def group_rows_by_list(
    list_ids: pa.Array | np.ndarray, rows: pa.Array | np.ndarray
) -> dict[int, np.ndarray]:
    """Group ``rows`` by the parallel array ``list_ids``, preserving input order."""
    groups = (
        pa.table({"list": list_ids, "row": rows})
        .group_by("list", use_threads=False)
        .aggregate([("row", "list")])
    )
    return {
        key.as_py(): group_rows.values.to_numpy()
        for key, group_rows in zip(groups["list"], groups["row_list"])
    }


def _group_lists_by_bucket(n_buckets: int) -> Column:
    """Group each query's ``list_ids`` by bucket into an array of (shelf, list_ids) structs."""

    @arrow_udf("array<struct<shelf: bigint, list_ids: array<bigint>>>")
    def group_by_bucket(list_ids: pa.Array) -> pa.Array:
        flat_list_ids = list_ids.flatten()
        query_bucket_keys = (
            pc.list_parent_indices(list_ids).to_numpy() * n_buckets
            + flat_list_ids.to_numpy() % n_buckets
        )
        query_bucket_keys = pa.array(query_bucket_keys).dictionary_encode()
        query_rows, buckets = np.divmod(
            query_bucket_keys.dictionary.to_numpy(), n_buckets
        )
        columns = [
            buckets,
            to_lists(query_bucket_keys.indices.to_numpy(), flat_list_ids, len(buckets)),
        ]
        return to_lists(
            query_rows,
            pa.StructArray.from_arrays(columns, ["shelf", "list_ids"]),
            len(list_ids),
        )

    return group_by_bucket("list_ids")
