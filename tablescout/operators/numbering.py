"""Assign globally ordered ids and batch numbers without a single-partition sort."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
)

from tablescout.operators.joins import null_safe_join
from tablescout.schemas import CRAWL_KEY, SNAPSHOT_KEY
from tablescout.session import checkpoint

BATCH_SIZE = 200

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_ROW_INDEX_BITS = 33


def assign_ids(
    rows: DataFrame, order_by: Sequence[str], after: int = 0, name: str = "text_id"
) -> DataFrame:
    """Assign sequential ids ``after + 1``, ``after + 2``, ... in the given order, which must have no ties.

    The sorted rows are checkpointed, so all downstream consumers see the same ids. Only one row count
    per partition is collected, to compute each partition's starting id.
    """
    sorted_rows = checkpoint(
        rows.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    first_ids = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_index = col("_slot").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return sorted_rows.withColumn(name, first_ids[partition_id] + row_index).drop(
        "_slot"
    )


def assign_batches(items: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_no`` per crawl, packing whole tables in name order until a batch has at least ``size`` items."""
    return null_safe_join(items, assign_table_batches(items, size), SNAPSHOT_KEY)


def assign_table_batches(items: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Return the ``batch_no`` of every table snapshot that has items.

    A batch boundary depends on all preceding tables, but a single crawl may be most of the input.
    The only state carried between tables is the fill level (item count) of the open batch, which has
    ``size`` possible values. The first pass computes each sorted partition's end state for every value.
    The driver chains these transitions to get each partition's start state, and a second pass numbers the batches.
    """
    item_counts = (
        items.groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("n_items"))
        .orderBy(*SNAPSHOT_KEY)
    )
    tables = checkpoint(
        item_counts.withColumns(
            {"crawl": to_json(struct(*CRAWL_KEY)), "part": spark_partition_id()}
        )
    )
    transitions = tables.select("part", "crawl", "n_items").mapInArrow(
        lambda record_batches: _compute_partition_transitions(record_batches, size),
        "part int, last_crawl string, fill array<bigint>, closed array<bigint>",
    )
    start_states = _resolve_partition_starts(transitions.collect())
    schema = tables.withColumn("batch_no", lit(0)).schema
    numbered = tables.mapInArrow(
        lambda record_batches: _number_batches(record_batches, start_states, size),
        schema,
    )
    return numbered.select(*SNAPSHOT_KEY, "batch_no")


def _iter_crawl_totals(
    record_batch: pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the crawl key and cumulative item counts for each run of consecutive tables from the same crawl."""
    runs = pc.run_end_encode(record_batch["crawl"])
    item_counts = np.split(record_batch["n_items"].to_numpy(), runs.run_ends.to_numpy())
    return zip(runs.values.to_pylist(), map(np.cumsum, item_counts))


def _iter_jump_tables(totals: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield binary lifting arrays mapping a batch end to the end 1, 2, 4, ... batches later, or ``len(totals)`` if none."""
    jump_table = np.append(totals.searchsorted(totals + size), len(totals))
    while jump_table[0] < len(totals):
        yield jump_table
        jump_table = jump_table[jump_table]


def _advance_batch_state(
    totals: np.ndarray, fill: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final fill level and number of batches closed by a run of tables, for each initial fill level."""
    last_end = totals.searchsorted(size - fill)
    n_closed = (last_end < len(totals)).astype(np.int64)
    for level, jump_table in reversed(list(enumerate(_iter_jump_tables(totals, size)))):
        in_bounds = jump_table[last_end] < len(totals)
        last_end = np.where(in_bounds, jump_table[last_end], last_end)
        n_closed = n_closed + in_bounds * 2**level
    return (
        totals[-1] + np.where(n_closed, -totals.take(last_end, mode="clip"), fill),
        n_closed,
    )


def _compute_partition_transitions(
    record_batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per partition with its last crawl's fill level and closed batch count, per initial fill level."""
    last_crawl = None
    fill = np.arange(size)
    n_closed = np.zeros(size, np.int64)
    for record_batch in record_batches:
        for crawl, totals in _iter_crawl_totals(record_batch):
            if last_crawl not in (None, crawl):
                fill[:], n_closed[:] = 0, 0
            last_crawl = crawl
            fill, n_newly_closed = _advance_batch_state(totals, fill, size)
            n_closed += n_newly_closed
    if last_crawl:
        partition_id = record_batch["part"][:1]
        yield pa.record_batch(
            {
                "part": partition_id,
                "last_crawl": [last_crawl],
                "fill": [fill],
                "closed": [n_closed],
            }
        )


def _resolve_partition_starts(
    transitions: list[Row],
) -> dict[int, tuple[str | None, int, int]]:
    """Chain the transitions to get each partition's start state: (crawl, fill level, closed batch count)."""
    start_states = {}
    crawl = None
    fill = 0
    n_closed = 0
    for transition in sorted(transitions):
        start_states[transition.part] = (crawl, fill, n_closed)
        if crawl != transition.last_crawl:
            fill, n_closed = 0, 0
        crawl, fill, n_closed = (
            transition.last_crawl,
            transition.fill[fill],
            n_closed + transition.closed[fill],
        )
    return start_states


def _number_batches(
    record_batches: Iterator[pa.RecordBatch], start_states: dict, size: int
) -> Iterator[pa.RecordBatch]:
    state = None
    for record_batch in record_batches:
        batch_numbers = []
        for crawl, totals in _iter_crawl_totals(record_batch):
            previous_crawl, fill, n_closed = (
                state or start_states[record_batch["part"][0].as_py()]
            )
            if crawl != previous_crawl:
                fill, n_closed = 0, 0
            batch_ends = totals.searchsorted([size - fill])
            for jump_table in _iter_jump_tables(totals, size):
                batch_ends = np.append(batch_ends, jump_table[batch_ends])
            batch_ends = batch_ends[batch_ends < len(totals)]
            batch_numbers.append(
                n_closed + 1 + batch_ends.searchsorted(np.arange(len(totals)))
            )
            state = (
                crawl,
                totals[-1] + (-totals[batch_ends[-1]] if len(batch_ends) else fill),
                n_closed + len(batch_ends),
            )
        yield record_batch.append_column(
            "batch_no", pa.array(np.concatenate(batch_numbers), pa.int32())
        )
