"""Table sinks for streaming aggregates. Rows hold totals rather than deltas, so writes are idempotent."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tablescout.operators.joins import null_safe_join, prefilter_by_keys, union_all
from tablescout.sources.table_set import Table, TableSet


def make_upsert_sink(output: TableSet, table: Table) -> Callable[[DataFrame], None]:
    """Create a sink that upserts each micro-batch into ``table``."""

    def write_batch(updates_df: DataFrame) -> None:
        with output.transaction() as txn:
            txn.upsert(table, updates_df)

    return write_batch


def make_rollup_sink(
    output: TableSet,
    partial_table: Table,
    rollup_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], None]:
    """Create a sink that rolls up a stream's bounded-size partial aggregates.

    The sink upserts each micro-batch into ``partial_table``. For each affected key of ``rollup_table``, it then
    applies ``aggregate`` to all of that key's partial aggregates and upserts the result.
    """

    def write_batch(updates_df: DataFrame) -> None:
        with output.transaction() as txn:
            txn.upsert(partial_table, updates_df)
            updates_df = txn.written(partial_table)
            existing_df = null_safe_join(
                prefilter_by_keys(
                    output.read(partial_table), updates_df, rollup_table.key
                ),
                updates_df,
                rollup_table.key,
                "left_semi",
            )
            unchanged_df = null_safe_join(
                existing_df, updates_df, partial_table.key, "left_anti"
            )
            txn.upsert(rollup_table, aggregate(union_all(unchanged_df, updates_df)))

    return write_batch
