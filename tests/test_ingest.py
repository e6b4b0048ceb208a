"""Tests that payloads and harvests are ingested atomically, exactly once and with increasing IDs."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablescout import schemas
from tablescout.jobs import harvest, ingest, reembed
from tablescout.models.embedding import HashingEmbedder, LengthLimitedEmbedder
from tablescout.operators import joins
from tablescout.session import create_local_dataframe
from tablescout.sources.store import VECTORS, ConstraintError, SearchStore
from tablescout.sources.table_set import TableSet
from tests.support import (
    make_describe_rows,
    failing,
    item,
    make_payload,
    make_requests_df,
    collect_sorted_rows,
    make_text_row,
    write_parquet,
)

EMBEDDER = HashingEmbedder(8)


@pytest.fixture
def store(spark, tmp_path):
    return SearchStore(spark, str(tmp_path / "store"), EMBEDDER.dims)


def crawl(spark, *columns):
    rows = make_describe_rows("t", columns, "Cədvəl") + failing(
        make_describe_rows("locked", columns), "describe"
    )
    return create_local_dataframe(spark, rows, schemas.DESCRIBE_ROWS)


def test_ingest_continues_id_sequence_and_deduplicates_by_payload_id(spark, store):
    body = make_payload(item("a"), item("b"))
    ingest.ingest(make_requests_df(spark, [body, make_payload()]), store, EMBEDDER)
    ingest.ingest(
        make_requests_df(spark, [body, make_payload(), body]),
        SearchStore(spark, store.tables.path),
        EMBEDDER,
    )
    store = SearchStore(spark, store.tables.path)
    stored_rows = collect_sorted_rows(
        store.contents().joined(), "text_id", "payload_id", "description"
    )
    assert stored_rows == [(1, 1, "a"), (2, 1, "b"), (3, 3, "a"), (4, 3, "b")]
    assert collect_sorted_rows(store.tables.read(ingest.RECEIPTS)) == [
        (1, "stored", 2),
        (2, "stored", 0),
        (3, "stored", 2),
    ]


def test_items_are_written_to_id_range_partitions_without_extra_shuffle(
    spark, store, plans
):
    with store.tables.transaction() as txn:
        txn.properties["last_id"] = 999_998
    bodies = [
        make_payload(item("a"), item("")),
        None,
        make_payload(),
        make_payload(item("a")),
    ]
    ingest.ingest(make_requests_df(spark, bodies), store, EMBEDDER)
    stored_rows = collect_sorted_rows(
        store.contents().joined(), "text_id", "payload_id", "description"
    )
    assert stored_rows == [(999_999, 1, "a"), (1_000_000, 1, ""), (1_000_001, 4, "a")]
    for table_name in ("texts", "vectors"):
        assert [
            partition_dir.rpartition("/")[2]
            for partition_dir in store.tables.folders[table_name]
        ] == ["part=0", "part=1"]
    assert plans.written and not any("Exchange" in plan for plan in plans.written)


@pytest.mark.parametrize("max_keys", [3, 2])
def test_only_duplicate_payloads_are_shuffled_unless_broadcast_limit_is_exceeded(
    spark, store, tmp_path, plans, monkeypatch, max_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_keys, raising=False)
    first, second, third = make_requests_df(
        spark, [make_payload(item(text)) for text in "abc"]
    ).collect()
    rows = [
        first,
        *[second] * 20,
        third,
        (*third[:2], None),
        *[(None, first[1], None)] * 2,
    ]
    write_parquet(tmp_path / "log.parquet", rows, schemas.INGEST_REQUESTS)
    ingest.ingest(spark.read.parquet(str(tmp_path / "log.parquet")), store, EMBEDDER)
    assert collect_sorted_rows(store.contents().texts, "text_id", "description") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert collect_sorted_rows(
        store.tables.read(ingest.FAILED_PAYLOADS), "payload_id"
    ) == [(3,), (None,)]
    assert (
        "LeftSemi" in plans.checkpointed[0].partition("Exchange hashpartitioning")[2]
    ) == (max_keys > 2)


def test_failed_payloads_are_recorded_without_partial_writes_and_can_be_retried(
    spark, store
):
    bodies = [
        make_payload(item("a"), item("too long")),
        make_payload(item("b")),
        make_payload(item("c"), item(None)),
    ]
    ingest.ingest(
        make_requests_df(spark, bodies),
        store,
        LengthLimitedEmbedder(EMBEDDER, max_chars=3),
    )
    assert collect_sorted_rows(store.contents().joined("full"), "description") == [
        ("b",)
    ]
    assert collect_sorted_rows(
        store.tables.read(ingest.FAILED_PAYLOADS),
        "payload_id",
        "body",
        "status",
        "cause",
    ) == [
        (1, bodies[0], "rolled_back", "text too long"),
        (3, bodies[2], "rejected", "bad_item"),
    ]

    ingest.ingest(ingest.get_payloads_to_retry(store), store, EMBEDDER)
    assert collect_sorted_rows(ingest.get_ingest_outcomes(store)) == [
        (1, "stored", 2, 2),
        (2, "stored", 1, 1),
        (3, "rejected", 0, 0),
    ]
    assert ingest.get_payloads_to_retry(store).isEmpty()


def test_append_harvest_is_idempotent_only_for_same_run_id(spark, store):
    for run_id in ("monday", "monday", None):
        ingest.append_harvest(
            crawl(spark, ("id", "int", "Açar")), store, EMBEDDER, run_id
        )
    stored_rows = collect_sorted_rows(store.contents().joined(), "text_id", "obj_type")
    assert stored_rows == [(1, "table"), (2, "column"), (3, "table"), (4, "column")]
    assert collect_sorted_rows(
        store.tables.read(ingest.SKIPPED_TABLES), "table_name", "cause"
    ) == [("locked", "permission denied")]


def test_ingest_export_matches_direct_harvest_ids_and_rejects_corrupt_payload(
    spark, store, tmp_path
):
    tables = [
        make_describe_rows(
            f"t{n}", [("a", "int", "A"), ("b", "int", "B")], catalog=f"c{n % 2}"
        )
        for n in range(24)
    ]
    crawl_df = create_local_dataframe(
        spark, [row for table in tables for row in table], schemas.DESCRIBE_ROWS
    )
    ingest.append_harvest(crawl_df, store, EMBEDDER)
    harvest.harvest_to_payloads(crawl_df, str(tmp_path / "export"), batch_size=2)
    (
        next((tmp_path / "export" / "payloads").glob("crawl_date=*")) / "damaged.txt"
    ).write_text('{"items": [{"obj')

    imported_store = SearchStore(spark, str(tmp_path / "other"), EMBEDDER.dims)
    for _ in range(2):
        report_df = ingest.ingest_export(
            spark, str(tmp_path / "export"), imported_store, EMBEDDER
        )
    columns = schemas.OBJECT_TEXTS.names
    assert collect_sorted_rows(
        imported_store.contents().texts, *columns
    ) == collect_sorted_rows(store.contents().texts, *columns)
    expected_stored = [
        (catalog, batch_no, "stored", 2)
        for catalog in ("c0", "c1")
        for batch_no in range(1, 13)
    ]
    assert collect_sorted_rows(
        report_df, "catalog", "batch_no", "status", "n_stored"
    ) == [*expected_stored, (None, None, "rejected", 0)]


def test_harvest_is_not_stored_if_any_item_fails_to_embed(spark, store):
    with pytest.raises(ConstraintError, match="null_embedding"):
        ingest.append_harvest(
            crawl(spark, ("id", "int", "x" * 50)),
            store,
            LengthLimitedEmbedder(EMBEDDER, max_chars=40),
        )
    assert not SearchStore(spark, store.tables.path, EMBEDDER.dims).exists


def test_upsert_embeds_only_new_and_changed_descriptions(spark, store):
    ingest.append_harvest(
        crawl(spark, ("a", "int", "Bir"), ("b", "int", "İki")), store, EMBEDDER
    )
    updated_crawl_df = crawl(
        spark, ("a", "date", "Bir"), ("b", "int", "Üç"), ("c", "int", "Dörd")
    )
    newer_embedder = LengthLimitedEmbedder(EMBEDDER)
    newer_embedder.model = "newer"
    actions = collect_sorted_rows(
        ingest.upsert_harvest(updated_crawl_df, store, newer_embedder)
    )
    assert actions == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "updated"),
        (4, "inserted"),
    ]
    rows_after_upsert = collect_sorted_rows(store.contents().joined())
    models = collect_sorted_rows(store.contents().vectors, "text_id", "model")
    assert models == [(1, "hash-8"), (2, "hash-8"), (3, "newer"), (4, "newer")]

    assert {
        action
        for _, action in collect_sorted_rows(
            ingest.upsert_harvest(updated_crawl_df, store, EMBEDDER)
        )
    } == {"unchanged"}
    assert collect_sorted_rows(store.contents().joined()) == rows_after_upsert


@pytest.mark.parametrize("strict", [False, True])
def test_upsert_handles_duplicate_and_null_keys_in_one_shuffle(
    spark, store, plans, strict
):
    table_row = (
        3,
        "table",
        "bank",
        "core",
        "t",
        None,
        None,
        "core.t: Cədvəl",
        "describe_extended",
    )
    text_rows = [
        make_text_row(1, "Köhnə", column="a"),
        make_text_row(2, "Bir", column="a"),
        table_row,
        make_text_row(4, None, column="b"),
    ]
    text_rows.append(make_text_row(5, table=None, column=None))
    store.create(
        create_local_dataframe(spark, text_rows, schemas.OBJECT_TEXTS),
        create_local_dataframe(spark, [], schemas.TEXT_VECTORS),
    )
    crawl_df = crawl(
        spark,
        ("a", "int", "Bir"),
        ("b", "int", "İki"),
        ("a", "int", "Sonra"),
        ("c", None, None),
    )
    actions = collect_sorted_rows(
        ingest.upsert_harvest(crawl_df.union(crawl_df), store, EMBEDDER, strict)
    )
    assert actions == [
        (2, "unchanged"),
        (3, "unchanged"),
        (4, "updated"),
        (6, "inserted"),
    ]
    assert collect_sorted_rows(store.contents().texts, "text_id") == [
        (n,) for n in range(1, 7)
    ]
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*col(umn)?_name#",
                "\n".join(plans.checkpointed),
            )
        )
        == 1
    )


class InterruptingEmbedder:
    """Test embedder that raises KeyboardInterrupt after a given number of successful calls."""

    def __init__(self, max_calls):
        self.model = EMBEDDER.model
        self.dims = EMBEDDER.dims
        self._steps = max_calls

    def embed(self, df, text_column):
        self._steps -= 1
        if self._steps < 0:
            raise KeyboardInterrupt
        return EMBEDDER.embed(df, text_column)


def test_interrupted_embedding_resumes_with_one_vector_per_non_null_description(
    spark, tmp_path
):
    text_rows = [
        make_text_row(0, None),
        *(make_text_row(n, f"text {n}") for n in range(1, 31)),
    ]
    texts_df = create_local_dataframe(spark, text_rows, schemas.OBJECT_TEXTS)
    with pytest.raises(KeyboardInterrupt):
        reembed.embed_descriptions(
            texts_df,
            InterruptingEmbedder(1),
            TableSet(spark, str(tmp_path)),
            texts_per_step=10,
        )
    assert 0 < TableSet(spark, str(tmp_path)).read(VECTORS).count() < 30

    for embedder in (EMBEDDER, InterruptingEmbedder(0)):
        reembed.embed_descriptions(texts_df, embedder, TableSet(spark, str(tmp_path)))
    assert collect_sorted_rows(
        TableSet(spark, str(tmp_path)).read(VECTORS), "text_id"
    ) == [(n,) for n in range(1, 31)]
    with pytest.raises(ConstraintError, match="holds vectors of hash-8"):
        reembed.embed_descriptions(
            texts_df, HashingEmbedder(16), TableSet(spark, str(tmp_path))
        )


def test_migration_preserves_ids_and_backfills_failed_vectors_on_rerun(
    spark, store, tmp_path
):
    ingest.ingest(
        make_requests_df(spark, [make_payload(item("a"), item("too long"), item("c"))]),
        store,
        EMBEDDER,
    )
    store.cascade_delete(spark.range(3, 4).toDF("text_id"))
    migrated_store = reembed.migrate_store(
        store,
        LengthLimitedEmbedder(HashingEmbedder(16), max_chars=3),
        str(tmp_path / "new"),
    )
    assert collect_sorted_rows(
        migrated_store.contents().joined("left"), "text_id", "dims"
    ) == [(1, 16), (2, None)]
    migrated_store = reembed.migrate_store(
        store, HashingEmbedder(16), str(tmp_path / "new")
    )
    assert collect_sorted_rows(
        migrated_store.contents().joined("left"), "text_id", "dims"
    ) == [(1, 16), (2, 16)]
    assert migrated_store.last_id == 3


def test_migration_writes_each_vector_once_with_bounded_file_size(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(reembed, "ELEMENTS_PER_FILE", 160, raising=False)
    texts_df = create_local_dataframe(
        spark, [make_text_row(n, f"text {n}") for n in range(40)], schemas.OBJECT_TEXTS
    )
    store.create(texts_df, create_local_dataframe(spark, [], schemas.TEXT_VECTORS))
    migrated_store = reembed.migrate_store(
        store, HashingEmbedder(16), str(tmp_path / "new")
    )
    file_metadata = map(
        pq.read_metadata, (tmp_path / "new").glob("*/vectors/**/*.parquet")
    )
    assert [metadata.num_rows for metadata in file_metadata] == [10] * 4
    assert collect_sorted_rows(
        migrated_store.contents().joined(), "text_id", "dims"
    ) == [(n, 16) for n in range(40)]
    migrated_store.cascade_delete(texts_df.filter("text_id > 0"))
    assert collect_sorted_rows(migrated_store.contents().vectors, "text_id") == [(0,)]


def test_invalid_vectors_are_not_committed(spark, tmp_path):
    class TruncatingEmbedder(HashingEmbedder):
        def embed(self, df, text_column):
            return (
                super()
                .embed(df, text_column)
                .withColumn("embedding", F.slice("embedding", 1, 3))
            )

    texts_df = create_local_dataframe(spark, [make_text_row(1)], schemas.OBJECT_TEXTS)
    with pytest.raises(ConstraintError, match="wrong_length"):
        reembed.embed_descriptions(
            texts_df, TruncatingEmbedder(), TableSet(spark, str(tmp_path))
        )
    assert TableSet(spark, str(tmp_path)).version == 0
