"""Recursive bucket splitting for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set has a MinHash sketch holding its first token under several random permutations, so two sets match on a
coordinate with probability equal to their Jaccard similarity. A bucket samples 1 / threshold coordinates on
average and partitions its members into child buckets by their token at each one. A pair at the threshold thus
shares one child of every common bucket in expectation, while less similar pairs are pruned level by level.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    xxhash64,
    zip_with,
)

from tablescout.llm.batches import HASH_MULTIPLIER
from tablescout.llm.documents import prefiltered_join, materialize
from tablescout.operators.joins import null_safe_join, union_all

SKETCH_TOKENS = 128
SMALL_BUCKET = 128
# Buckets with up to this many sets (16 MB of sketches) are fully split within a single task.
SETS_PER_TASK = 1 << 15
EXPECTED_DEPTH = 8
DENSE_SHARE = 0.8

_LEAF = ("path", "set_id", "load")


def build_leaf_buckets(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Assign sets (set_id, weight, sketch) to leaf buckets for all-pairs comparison.

    Returns (path, set_id, load), where ``load`` is the bucket's total weight. Runs are added until, given
    the depths they reached, a pair at the ``threshold`` shares a bucket with probability at least ``recall``.
    """
    if (1 - threshold) ** SKETCH_TOKENS >= 1 - recall:
        raise ValueError(
            f"Sketches of {SKETCH_TOKENS} tokens cannot reach a recall of {recall} at {threshold}"
        )
    leaves, depths = [], []
    while not depths or joint_miss_probability(threshold, depths) > 1 - recall:
        n_runs = _estimate_additional_runs(threshold, recall, depths)
        levels = _run(sets, range(len(depths), len(depths) + n_runs), threshold)
        leaves = leaves + levels
        depths = depths + [len(levels) + 1] * n_runs
    return union_all(*leaves)


def _estimate_additional_runs(
    threshold: float, recall: float, depths: list[int]
) -> int:
    """Estimate the extra runs needed to reach ``recall``, allowing for deeper runs since each batch is a full scan."""
    if not depths:
        return max(
            1,
            math.ceil(
                math.log(1 - recall)
                / math.log(miss_probability(threshold, EXPECTED_DEPTH))
            ),
        )
    for n_runs in range(1, len(depths)):
        if (
            joint_miss_probability(threshold, depths + [max(depths) * 3 // 2] * n_runs)
            <= 1 - recall
        ):
            return n_runs
    return len(depths)


def joint_miss_probability(threshold: float, depths: Sequence[int]) -> float:
    """Return the probability that all runs, with the given ``depths``, miss a pair at the threshold.

    The runs share the same sketches, so they are only conditionally independent given the number of matching tokens.
    """
    total = 0.0
    for n in range(SKETCH_TOKENS + 1):
        binomial_prob = (
            math.comb(SKETCH_TOKENS, n)
            * threshold**n
            * (1 - threshold) ** (SKETCH_TOKENS - n)
        )
        total += binomial_prob * math.prod(
            miss_probability(threshold, depth, n / SKETCH_TOKENS) for depth in depths
        )
    return total


def miss_probability(
    threshold: float, depth: int, match_rate: float | None = None
) -> float:
    """Return the probability that a pair shares no path in a single run after ``depth`` splits.

    ``match_rate`` is the fraction of tokens on which the pair's sketches match, and defaults to the threshold.
    """
    match_rate = threshold if match_rate is None else match_rate
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    miss_prob = 0.0
    for _ in range(depth):
        branch_miss_prob = 1 - match_rate * (1 - miss_prob)
        miss_prob = branch_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    return max(miss_prob, math.ulp(1))


def _run(sets: DataFrame, run_ids: range, threshold: float) -> list[DataFrame]:
    """Return the leaf buckets of a batch of runs, one DataFrame per level.

    Sketches are shuffled only for members of large buckets. The first level applies two splits,
    because a single shared token groups far too many dissimilar sets.
    """
    path, is_dense = col("path"), col("dense")
    bucket_aggs = (count("*").alias("size"), F.sum("weight").alias("load"))
    roots = sets.withColumn(
        "path", explode(array(*(xxhash64(lit(run_id)) for run_id in run_ids)))
    )
    nodes = _split_buckets(_split_buckets(roots, threshold), threshold).drop("sketch")
    shared_paths = materialize(
        nodes.groupBy(path).agg(*bucket_aggs).filter("size > 1"), "shared-paths"
    )
    first_level = materialize(
        prefiltered_join(nodes, shared_paths, ["path"]), "first-level"
    )
    max_bucket_size = shared_paths.agg(F.max("size")).first()[0] or 0
    if max_bucket_size <= SMALL_BUCKET:
        return [first_level.select(*_LEAF)]

    is_small = col("size") <= SMALL_BUCKET
    fits_in_task = col("size") <= SETS_PER_TASK
    nodes = prefiltered_join(
        sets, first_level.filter(~is_small).select("set_id", path), ["set_id"]
    )
    leaves, local_nodes, depth = (
        [first_level.filter(is_small).select(*_LEAF, lit(0).alias("level"))],
        [],
        0,
    )
    while max_bucket_size > SETS_PER_TASK:
        buckets = (
            nodes.groupBy(path)
            .agg(*bucket_aggs, _is_dense_bucket(threshold).alias("dense"))
            .filter("size > 1")
        )
        level = materialize(
            null_safe_join(nodes, buckets, ["path"], "inner"), "level"
        ).withColumn("level", lit(depth))
        leaves.append(level.filter(~fits_in_task & is_dense).select(*_LEAF, "level"))
        local_nodes.append(level.filter(fits_in_task).select(*nodes.columns, "level"))
        oversized = level.filter(~fits_in_task & ~is_dense)
        max_bucket_size = oversized.agg(F.max("size")).first()[0] or 0
        nodes = _split_buckets(oversized, threshold)
        depth = depth + 1

    local_leaves = _split_buckets_locally(
        union_all(*local_nodes, nodes.withColumn("level", lit(depth))), threshold
    )
    n_levels = max(depth, 1 + (local_leaves.agg(F.max("level")).first()[0] or 0))
    leaves = union_all(*leaves, local_leaves.filter("size > 1").select(*_LEAF, "level"))
    return [
        leaves.filter(col("level") == level).select(*_LEAF) for level in range(n_levels)
    ]


def _split_buckets_locally(nodes: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket until its leaves are small or dense, and materialize their members with ``size`` and ``level``.

    A passage shared by many texts keeps a bucket large for many levels. Splitting in-task avoids a shuffle per level.
    """
    max_leaf_size = SMALL_BUCKET
    min_dense_matches = DENSE_SHARE * threshold * SKETCH_TOKENS

    def split_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("set_id")
        sketches = (
            bucket["sketch"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, SKETCH_TOKENS)
        )
        weights = bucket["weight"].to_numpy()
        leaves = []
        stack = [
            (
                bucket["path"][0].as_py(),
                bucket["level"][0].as_py(),
                np.arange(len(bucket)),
            )
        ]
        while stack:
            path, level, members = stack.pop()
            rng = (
                np.random.default_rng(path % (1 << 64))
                if len(members) > max_leaf_size
                else None
            )
            if (
                rng is None
                or np.equal(*sketches[rng.choice(members, 2, replace=False)]).sum()
                >= min_dense_matches
            ):
                leaves.append(
                    (members, path, weights[members].sum(), len(members), level)
                )
                continue
            for coordinate in rng.integers(
                SKETCH_TOKENS, size=math.floor(rng.random() + 1 / threshold)
            ):
                sorted_members = members[
                    sketches[members, coordinate].argsort(kind="stable")
                ]
                tokens, starts = np.unique(
                    sketches[sorted_members, coordinate], return_index=True
                )
                paths = tokens.astype(np.uint64) * HASH_MULTIPLIER + rng.integers(
                    1 << 64, dtype=np.uint64
                )
                children = zip(
                    paths.view(np.int64).tolist(), np.split(sorted_members, starts[1:])
                )
                stack.extend(
                    (child_path, level + 1, child_members)
                    for child_path, child_members in children
                )
        members, *metadata = zip(*leaves)
        columns = dict(
            zip(
                ("path", "load", "size", "level"),
                np.repeat(metadata, list(map(len, members)), axis=1),
            )
        )
        return pa.table(
            {"set_id": bucket["set_id"].take(np.concatenate(members)), **columns}
        )

    schema = "set_id binary, path bigint, load bigint, size bigint, level bigint"
    return materialize(
        nodes.groupBy("path").applyInArrow(split_bucket, schema), "leaves"
    )


def _split_buckets(nodes: DataFrame, threshold: float) -> DataFrame:
    """Assign each bucket member to one child bucket per sampled sketch coordinate."""
    uniform = pmod(xxhash64("path"), lit(1 << 30)) / (1 << 30)
    branches = sequence(lit(1), floor(uniform + 1 / threshold))
    token = col("sketch")[pmod(xxhash64("path", "branch"), lit(SKETCH_TOKENS))]
    child_path = xxhash64("path", "branch", token).alias("path")
    return nodes.withColumn("branch", explode(branches)).select(
        child_path, "set_id", "weight", "sketch"
    )


def _is_dense_bucket(threshold: float) -> Column:
    """Return an aggregate that checks whether two random members are near or above the similarity threshold.

    Splitting would not shrink a bucket of such sets. The probability of stopping equals the fraction of
    such pairs, so the expected cost of the all-pairs comparison is just their count.
    """
    sample_key = xxhash64("path", "set_id")
    matches = zip_with(
        min_by("sketch", sample_key), max_by("sketch", sample_key), lambda a, b: a == b
    )
    return size(array_remove(matches, False)) >= DENSE_SHARE * threshold * SKETCH_TOKENS
