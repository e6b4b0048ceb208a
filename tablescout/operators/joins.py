"""Join and ranking helpers that tolerate data skew."""

from collections.abc import Sequence
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, struct, xxhash64

from tablescout.schemas import BIGINT
from tablescout.session import (
    disable_union_output_partitioning,
    collect_bounded,
    estimated_bytes,
)

MAX_NARROWING_KEYS = 1_000_000
BYTES_WORTH_NARROWING = 64 << 20
# This many composite string keys make a hash table of a few tens of megabytes, less than a sort-merge join needs.
MAX_BROADCAST_KEYS = 200_000


def union_all(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    disable_union_output_partitioning(dfs[0].sparkSession)
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup with one or a few rows per key. Null keys match each other.

    Use this to join an aggregate back to its source rows. With plain equality, Spark would reuse the
    aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting a hot key.
    Null-safe keys force a separate shuffle on each side, so AQE can split skewed partitions.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the checkpointed ``keys_df`` if it has at most ``MAX_BROADCAST_KEYS`` rows.

    The optimizer estimates a checkpoint's size from its source, and only corrects it after shuffling the other side.
    """
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def prefilter_by_keys(
    table: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` before a join, returning a superset of the rows whose non-null keys are in ``wanted``.

    If ``wanted`` has few keys, they are broadcast so that a small batch never shuffles a large
    table. A single bigint key also gets a range predicate, which enables file skipping.
    """
    if estimated_bytes(table) < BYTES_WORTH_NARROWING:
        return table
    numeric_key = (
        col(keys[0])
        if [table.schema[key].dataType for key in keys] == [BIGINT]
        else xxhash64(*keys)
    )
    collected_keys = collect_bounded(
        wanted.select(numeric_key.alias("_wanted")).distinct(), MAX_NARROWING_KEYS
    )
    if collected_keys is None:
        return table
    in_range_df = table.filter(
        numeric_key.between(*pc.min_max(collected_keys["_wanted"]).as_py().values())
    )
    keys_df = table.sparkSession.createDataFrame(collected_keys, "_wanted bigint")
    return in_range_df.join(
        broadcast(keys_df), numeric_key == col("_wanted"), "left_semi"
    )


def filter_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``."""
    return df.join(
        prefilter_by_keys(existing_df.select(key), df, [key]), key, "left_anti"
    )


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicate rows. Optimized for wide rows whose ``key`` rarely repeats.

    The keys are counted first. If few are duplicated, only the rows with those keys are shuffled.
    """
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    collected_keys = collect_bounded(duplicate_keys, MAX_BROADCAST_KEYS)
    if collected_keys is None:
        return df.distinct()
    if not collected_keys.num_rows:
        return df
    keys_df = broadcast(
        df.sparkSession.createDataFrame(collected_keys, duplicate_keys.schema)
    )
    return union_all(
        null_safe_join(df, keys_df, [key], "left_anti"),
        null_safe_join(df, keys_df, [key], "left_semi").distinct(),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    Spark also applies a literal limit before the shuffle, so each task sends few rows even for a skewed group.
    """
    ranked_df = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank) <= limit)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the value with the highest count, breaking ties by smallest value."""
    return F.min(struct(-col(count_col), value_col))[value_col]
