"""Tests for publishing tables to a live catalog and crawling their metadata."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, unix_seconds

from tablescout import schemas
from tablescout.jobs.ask import answer_question
from tablescout.jobs.harvest import harvest
from tablescout.jobs.ingest import append_harvest
from tablescout.jobs.provision import GOLD_TABLES
from tablescout.models.answering import FirstLineAnswerer
from tablescout.models.embedding import HashingEmbedder
from tablescout.operators.context import render_hits
from tablescout.operators.inventory import list_crawled_columns
from tablescout.plans.gold import provision_gold_tables
from tablescout.session import create_local_dataframe
from tablescout.sources import catalog
from tablescout.sources.catalog import DocumentedTable
from tablescout.sources.store import SearchStore
from tests.awkward_tables import DST_GAP_TIMESTAMP
from tests.support import read_pandas, collect_sorted_rows

CATALOG = "spark_catalog"


@pytest.fixture(scope="module")
def gold_columns(spark, data_dir, tmp_path_factory):
    existing_table = DocumentedTable(
        "payment", spark.range(3), "An earlier version", {"id": "Gone soon"}
    )
    catalog.publish_tables(
        spark, CATALOG, "gold", str(tmp_path_factory.mktemp("gold")), [existing_table]
    )
    return provision_gold_tables(spark, data_dir)


def test_provisioning_replaces_existing_tables_and_preserves_row_counts(
    gold_columns, data_dir
):
    expected = []
    for name, table in GOLD_TABLES.items():
        source_pdf = read_pandas(data_dir, table.source)
        assert list(source_pdf.columns) == [column for column, _, _ in table.columns]
        expected += [
            (
                name,
                column,
                position,
                data_type,
                comment,
                table.comment,
                "2",
                len(source_pdf),
                source_pdf[column].count(),
            )
            for position, (column, data_type, comment) in enumerate(
                table.columns, start=1
            )
        ]
    assert len(expected) == 33
    assert collect_sorted_rows(gold_columns) == sorted(expected)


@pytest.mark.usefixtures("gold_columns")
def test_search_over_harvested_banking_catalog_finds_loan_schedule_table(
    spark, tmp_path
):
    snapshot_path = str(tmp_path / "crawl")
    items_df = harvest(spark, CATALOG, snapshot_path, ["gold"], label="bank")
    lines = [row.line for row in render_hits(items_df).collect()]
    assert len(lines) == 38
    assert "- TABLE: bank.gold.payment — gold.payment: Kredit ödənişləri" in lines
    assert (
        "- COLUMN: bank.gold.payment.amount (decimal(18,2)) — Ödəniş məbləği" in lines
    )

    embedder = HashingEmbedder(1024)
    store = SearchStore(spark, str(tmp_path / "store"), 1024)
    append_harvest(spark.read.parquet(snapshot_path), store, embedder)
    reply = answer_question(
        "kreditlərin plan cədvəli hansıdır?",
        store.contents(),
        embedder,
        FirstLineAnswerer(),
    )
    assert len(reply.references) == 12
    assert reply.answer.startswith("- TABLE: bank.gold.loan_schedule — ")


def test_crawl_quotes_identifiers_skips_views_and_tolerates_dropped_table(
    spark, tmp_path
):
    special_chars_comment = 'it\'s \\ "odd"\n${spark.master} -- ;'
    tables = [
        DocumentedTable(
            "select",
            spark.range(1).toDF("a.b `c`"),
            special_chars_comment,
            {"a.b `c`": special_chars_comment},
        ),
        DocumentedTable("doomed", spark.range(1)),
    ]
    spark.range(1).createOrReplaceTempView("scratch")
    catalog.publish_tables(spark, CATALOG, "2025", str(tmp_path / "tables"), tables)
    listing_df = catalog.scan_tables(spark, CATALOG).where(col("namespace") == "2025")
    spark.sql("DROP TABLE `2025`.doomed")

    snapshot_df = catalog.snapshot_tables(listing_df, str(tmp_path / "crawl"))
    assert snapshot_df.schema == schemas.DESCRIBE_ROWS
    assert (
        snapshot_df.where(col("error").contains("TABLE_OR_VIEW_NOT_FOUND")).count() == 2
    )
    assert collect_sorted_rows(
        list_crawled_columns(snapshot_df).drop("catalog", "crawl_date", "namespace")
    ) == [
        ("doomed", 1, None, None, None, None, True),
        (
            "select",
            1,
            "a.b `c`",
            "bigint",
            special_chars_comment,
            special_chars_comment,
            False,
        ),
    ]
    assert collect_sorted_rows(
        catalog.scan_columns(listing_df).select("command").distinct()
    ) == [("describe",)]
    assert (
        catalog.scan_table_details(listing_df)
        .where(col("col_name") == "Comment")
        .first()
        .data_type
        == special_chars_comment
    )


@pytest.mark.parametrize("names_per_page", [3, 4, 5])
def test_table_seq_is_consecutive_across_pages_and_namespaces(
    spark, tmp_path, monkeypatch, names_per_page
):
    monkeypatch.setattr(catalog, "NAMES_PER_PAGE", names_per_page)
    monkeypatch.setattr(catalog, "NAMESPACES_AT_ONCE", 1)
    expected = [
        ("paged_a", "x", 1),
        ("paged_a", "y", 2),
        ("paged_b", "w", 3),
        ("paged_b", "x", 4),
    ]
    for namespace, name, seq in reversed(expected):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{name} (id int) USING parquet LOCATION '{tmp_path}/{seq}'"
        )
    listing_df = catalog.scan_tables(
        spark, CATALOG, ["paged_b", "paged_a", "`paged_b`"]
    )
    assert (
        collect_sorted_rows(listing_df, "namespace", "table_name", "table_seq")
        == expected
    )


def test_empty_namespace_returns_no_items_and_unknown_namespace_raises(spark, tmp_path):
    assert harvest(spark, CATALOG, str(tmp_path / "crawl"), ["default"]).isEmpty()
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_FOUND.*nowhere"):
        catalog.scan_tables(spark, CATALOG, ["nowhere"])


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    converted_df = catalog.convert_ntz_to_timestamp(
        create_local_dataframe(spark, [(DST_GAP_TIMESTAMP,)], "at timestamp_ntz")
    )
    assert converted_df.select(unix_seconds("at")).first()[0] == 1741487400
