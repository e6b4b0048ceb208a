"""Tests for the harvest rules and the jobs that write items and payloads."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import day, raise_error

from tablescout import schemas
from tablescout.jobs import harvest, history
from tablescout.operators.items import harvest_items
from tablescout.plans.catalog_reports_sql import COLUMN_HISTORY
from tablescout.session import create_local_dataframe
from tablescout.sources.payload_files import read_requests, write_requests
from tablescout.sources.table_set import TableSet
from tablescout.sources.tables import read_table
from tests.support import (
    assert_same_table,
    make_describe_rows,
    failing,
    collect_sorted_rows,
    run_sql,
)


def make_crawl_df(spark, *tables):
    return create_local_dataframe(
        spark, [row for table in tables for row in table], schemas.DESCRIBE_ROWS
    )


@pytest.mark.parametrize(
    ("strict", "names"), [(False, ["a", "p", "p"]), (True, ["a", "p"])]
)
def test_partition_column_is_duplicated_only_in_lenient_mode(spark, strict, names):
    trailer = [
        ("# Partition Information", "", ""),
        ("# col_name", "data_type", "comment"),
        ("p", "int", None),
    ]
    crawl_df = make_crawl_df(
        spark,
        make_describe_rows(
            "t", [("a", "int", "\t"), ("p", "int", None)], trailer=trailer
        ),
    )
    assert collect_sorted_rows(harvest_items(crawl_df, strict), "description") == [
        (f"{name} sütunu, tipi: int",) for name in names
    ]


@pytest.mark.parametrize(
    ("strict", "descriptions"), [(False, [("core.t: string",)]), (True, [])]
)
def test_column_type_is_parsed_as_table_comment_only_in_lenient_mode(
    spark, strict, descriptions
):
    items_df = harvest_items(
        make_crawl_df(
            spark, make_describe_rows("t", [("UserComment", "string", None)])
        ),
        strict,
    )
    assert (
        collect_sorted_rows(items_df.filter("obj_type = 'table'"), "description")
        == descriptions
    )


def test_failed_tables_are_skipped_and_reported(spark, tmp_path):
    valid_rows, denied_rows, partial_rows = (
        make_describe_rows(name, [("id", "int", "Açar")], "Cədvəl")
        for name in ("good", "denied", "half")
    )
    crawl_df = make_crawl_df(
        spark,
        valid_rows,
        failing(denied_rows, "describe_extended"),
        failing(partial_rows, "describe", None),
    )
    items_df = harvest.harvest_to_table(crawl_df, str(tmp_path / "out"))
    assert collect_sorted_rows(items_df, "table_name", "row_seq") == [
        ("good", 0),
        ("good", 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "skipped")), "table_name", "cause"
    ) == [
        ("denied", "permission denied"),
        ("half", "output of a describe command is missing"),
    ]


def test_payload_export_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    crawl_df = read_table(spark, awkward_dir, "describe_rows")
    output_dir = tmp_path / "out"
    with pytest.raises(PySparkException, match="stopped"):
        harvest.harvest_to_payloads(
            crawl_df.withColumn("comment", raise_error("stopped").cast("string")),
            str(output_dir),
        )
    assert not output_dir.exists()
    for _ in range(2):
        harvest.harvest_to_payloads(crawl_df, str(output_dir), batch_size=10)

    lines = [
        line
        for path in output_dir.glob("payloads/*/*.txt")
        for line in path.read_bytes().splitlines()
    ]
    payloads = [json.loads(line) for line in lines]
    assert all(list(payload) == ["items"] and payload["items"] for payload in payloads)
    written_items = [item for payload in payloads for item in payload["items"]]
    expected_items = [
        row.asDict()
        for row in harvest_items(crawl_df).select(*schemas.ITEM_FIELDS).collect()
    ]
    assert sorted(written_items, key=repr) == sorted(expected_items, key=repr)


def test_requests_round_trip_through_json_files(spark, awkward_dir, tmp_path):
    requests_df = read_table(spark, awkward_dir, "ingest_requests")
    write_requests(requests_df, str(tmp_path / "landed"))
    assert collect_sorted_rows(
        read_requests(spark, str(tmp_path / "landed"))
    ) == collect_sorted_rows(requests_df)


@pytest.mark.parametrize(
    "merges",
    [[(3, 10), (17,), (17, 24)], [(10, 24), (3, 17), (3, 10, 17, 24)]],
    ids=["in order", "late"],
)
def test_history_is_independent_of_merge_order_and_batching(
    spark, data_dir, tmp_path, merges
):
    crawl_df = read_table(spark, data_dir, "describe_rows")
    for days in merges:
        history.merge_crawls(
            crawl_df.filter(day("crawl_date").isin(*days)),
            TableSet(spark, str(tmp_path)),
        )
    versions_df = TableSet(spark, str(tmp_path)).read(history.VERSIONS)
    assert_same_table(versions_df.toArrow(), run_sql(data_dir, COLUMN_HISTORY))
