"""Cogroup two sets of vectors by key, salting large keys to produce tiles of bounded size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tablescout.operators.joins import null_safe_join, union_all
from tablescout.search.space import Space

TILE_BYTES = 8 << 20
MIN_TILE_ROWS = 4096


def max_tile_rows(space: Space, scale: int = 1) -> int:
    """Return the maximum average row count per side of a tile, for a budget of ``scale * TILE_BYTES``."""
    return max(MIN_TILE_ROWS, space.rows_in(scale * TILE_BYTES))


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: tuple[str, str],
    max_rows: int,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles so that each left-right pair with equal keys appears in exactly one call.

    If a key has more than ``max_rows`` rows on one side, that side is salted by a hash of its id
    column and the other side is replicated for each salt. ``compare_fn`` may receive an empty side.
    Both inputs are read twice, first to count the rows per key.
    """
    tagged_keys = union_all(
        left.select(*keys, lit(True).alias("is_left")),
        right.select(*keys, lit(False).alias("is_left")),
    )
    salt_counts = tagged_keys.groupBy(*keys).agg(
        ceil(count_if("is_left") / max_rows).alias("left_pieces"),
        ceil(count_if(~col("is_left")) / max_rows).alias("right_pieces"),
    )
    salt_counts = salt_counts.filter(
        (col("left_pieces") > 0) & (col("right_pieces") > 0)
    )

    def group_by_tile(df: DataFrame, id_column: str, side: str, other_side: str):
        salted = (
            null_safe_join(df, salt_counts, keys, "inner")
            .withColumn(
                f"{side}_piece", pmod(xxhash64(id_column), col(f"{side}_pieces"))
            )
            .withColumn(
                f"{other_side}_piece",
                explode(sequence(lit(0), col(f"{other_side}_pieces") - 1)),
            )
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        columns = [
            col(name).alias(name) for name in (*df.columns, "left_piece", "right_piece")
        ]
        return salted.select(columns).groupBy(*keys, "left_piece", "right_piece")

    tiles = group_by_tile(left, ids[0], "left", "right").cogroup(
        group_by_tile(right, ids[1], "right", "left")
    )
    return tiles.applyInArrow(compare_fn, schema)
