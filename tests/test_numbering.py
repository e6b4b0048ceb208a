"""Test that IDs and batch numbers follow a global ordering across partitions."""

import random
from datetime import timedelta

import pytest

from tablescout.operators.numbering import assign_batches, assign_ids
from tablescout.session import create_local_dataframe
from tests.support import MONDAY, get_executed_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_items_df(spark, sizes_by_crawl):
    rows = [
        ("bank", MONDAY + timedelta(days=day), "core", f"t{table_index:04d}")
        for day, sizes in enumerate(sizes_by_crawl)
        for table_index, size in enumerate(sizes)
        for _ in range(size)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "catalog string, crawl_date date, namespace string, table_name string",
    )


def test_ids_are_contiguous_without_single_partition_shuffle(spark):
    numbered_df = assign_ids(
        spark.range(1000).selectExpr("-id AS key").repartition(5), ["key"], after=2**40
    )
    assert collect_sorted_rows(numbered_df) == [
        (key, 2**40 + 1000 + key) for key in range(-999, 1)
    ]
    assert numbered_df.rdd.getNumPartitions() > 1
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_empty_input_returns_empty_result(spark):
    assert assign_ids(spark.range(0), ["id"]).isEmpty()
    assert assign_batches(make_items_df(spark, [])).isEmpty()


def test_tables_are_not_split_across_batches(spark):
    batched_df = assign_batches(make_items_df(spark, [[150, 150, 150, 150, 10]]))
    assert collect_sorted_rows(batched_df.groupBy("batch_no").count()) == [
        (1, 300),
        (2, 300),
        (3, 10),
    ]


def test_batches_match_sequential_assignment_when_crawls_span_and_share_partitions(
    spark,
):
    rng = random.Random(0)
    crawls = [
        [rng.choice([1, 2, 3, 7, 12]) for _ in range(n_tables)]
        for n_tables in (3, 400, 1, 2, 90, 5)
    ]
    expected = []
    for sizes in crawls:
        batch_no, items_in_batch = 1, 0
        for size in sizes:
            expected.append(batch_no)
            items_in_batch += size
            if items_in_batch >= 10:
                batch_no, items_in_batch = batch_no + 1, 0
    assert [
        row[-1]
        for row in collect_sorted_rows(
            assign_batches(make_items_df(spark, crawls), size=10).distinct()
        )
    ] == expected
