"""Tests for atomic table transactions, store constraints and maintenance jobs."""

import math
import shutil

import pytest

from tablescout import schemas
from tablescout.jobs import maintenance
from tablescout.operators import joins
from tablescout.operators.crawls import get_latest_crawl
from tablescout.plans.inputs import create_seeded_store
from tablescout.schemas import INT, STRING, record
from tablescout.session import create_local_dataframe
from tablescout.sources import table_set
from tablescout.sources.store import ConstraintError, SearchStore
from tablescout.sources.table_set import Table, TableSet
from tablescout.sources.tables import read_table
from tests.support import (
    get_executed_plan,
    collect_sorted_rows,
    make_text_row,
    make_vectors_df,
    write_parquet,
)

COUNTS = Table("counts", record(name=STRING, n=INT), key=("name",), partition_by="n")


def make_texts_df(spark, *rows):
    return create_local_dataframe(spark, rows, schemas.OBJECT_TEXTS)


def apply_counts_change(tables, method, *rows):
    target = [COUNTS] if method == "delete" else COUNTS
    with tables.transaction() as txn:
        getattr(txn, method)(
            target, create_local_dataframe(tables.spark, rows, COUNTS.schema)
        )


class TestTableSet:
    def test_upserts_and_deletes_affect_only_previously_written_rows(
        self, spark, tmp_path
    ):
        tables = TableSet(spark, str(tmp_path))
        apply_counts_change(tables, "append", ("a", 1), ("b", 1), (None, 1), ("", 1))
        apply_counts_change(tables, "upsert", ("a", 2), (None, 2), ("c", 2))
        apply_counts_change(tables, "delete", ("b", None), ("c", None))
        apply_counts_change(tables, "append", ("b", 4))
        assert collect_sorted_rows(TableSet(spark, str(tmp_path)).read(COUNTS)) == [
            ("", 1),
            ("a", 2),
            ("b", 4),
            (None, 2),
        ]

    def test_interrupt_after_write_commits_nothing(self, spark, tmp_path):
        tables = TableSet(spark, str(tmp_path))
        apply_counts_change(tables, "append", ("a", 1))
        with pytest.raises(KeyboardInterrupt), tables.transaction() as txn:
            txn.replace(
                COUNTS, create_local_dataframe(spark, [("z", 9)], COUNTS.schema)
            )
            txn.properties["touched"] = True
            assert collect_sorted_rows(txn.written(COUNTS)) == [("z", 9)]
            raise KeyboardInterrupt
        for reader in (tables, TableSet(spark, str(tmp_path))):
            assert (collect_sorted_rows(reader.read(COUNTS)), reader.properties) == (
                [("a", 1)],
                {},
            )

    def test_concurrent_writer_fails_instead_of_losing_an_update(self, spark, tmp_path):
        first_writer = TableSet(spark, str(tmp_path))
        second_writer = TableSet(spark, str(tmp_path))
        apply_counts_change(first_writer, "append", ("a", 1))
        with pytest.raises(FileExistsError):
            apply_counts_change(second_writer, "append", ("b", 1))
        assert collect_sorted_rows(TableSet(spark, str(tmp_path)).read(COUNTS)) == [
            ("a", 1)
        ]

    def test_only_affected_partitions_are_rewritten_and_reads_are_plain_scans(
        self, spark, tmp_path, configure
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        tables = TableSet(spark, str(tmp_path))
        apply_counts_change(
            tables, "append", ("a", 1), ("b", 1), ("c", 2), ("d", None), ("e", None)
        )
        rewritten_dir, unchanged_dir, emptied_dir = tables.folders["counts"]
        apply_counts_change(tables, "upsert", ("a", 3))
        apply_counts_change(
            tables, "delete", ("d", None), ("e", None), ("unknown", None)
        )
        counts_df = tables.read(COUNTS)
        assert collect_sorted_rows(counts_df) == [("a", 3), ("b", 1), ("c", 2)]
        assert not any(
            operator in get_executed_plan(counts_df)
            for operator in ("Join", "Exchange", "Union")
        )
        assert unchanged_dir in tables.folders["counts"]
        assert sorted(folder.split("/")[-1] for folder in tables.folders["counts"]) == [
            "n=1",
            "n=2",
            "n=3",
        ]
        assert tables.unused_folders() == [
            str(tmp_path / rewritten_dir),
            str(tmp_path / emptied_dir),
        ]

    @pytest.mark.parametrize("max_keys", [3, 2])
    def test_rewrite_shuffles_only_when_keys_exceed_broadcast_limit(
        self, spark, tmp_path, configure, plans, monkeypatch, max_keys
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_keys, raising=False)
        tables = TableSet(spark, str(tmp_path))
        apply_counts_change(
            tables, "append", ("a", 1), ("a", 2), (None, 1), ("b", 1), ("b", 1), ("", 2)
        )
        apply_counts_change(
            tables, "upsert", ("a", 3), (None, 3), ("c", 3), ("d", None)
        )
        assert collect_sorted_rows(tables.read(COUNTS)) == [
            ("", 2),
            ("a", 3),
            ("b", 1),
            ("b", 1),
            ("c", 3),
            ("d", None),
            (None, 3),
        ]
        rewrite_plan = plans.written[-1]
        assert (
            "BroadcastExchange" in rewrite_plan,
            "Exchange hashpartitioning" in rewrite_plan,
        ) == (max_keys > 2, max_keys < 3)

    def test_file_spanning_many_partitions_is_rebalanced_on_rewrite(
        self, spark, tmp_path, plans
    ):
        rows = [(f"name {n:02}", n) for n in range(12)]
        write_parquet(tmp_path / "export.parquet", rows, COUNTS.schema)
        tables = TableSet(spark, str(tmp_path / "tables"))
        with tables.transaction() as txn:
            txn.link(COUNTS, str(tmp_path / "export.parquet"))
        apply_counts_change(tables, "delete", rows[0])
        assert collect_sorted_rows(tables.read(COUNTS)) == rows[1:]
        assert "REBALANCE" in plans.written[-1]

    def test_interrupt_after_partition_rewrite_commits_nothing(self, spark, tmp_path):
        tables = TableSet(spark, str(tmp_path))
        apply_counts_change(tables, "append", ("a", 1), ("b", 1))
        with pytest.raises(KeyboardInterrupt), tables.transaction() as txn:
            txn.upsert(COUNTS, create_local_dataframe(spark, [("a", 2)], COUNTS.schema))
            txn.flush()
            raise KeyboardInterrupt
        assert collect_sorted_rows(TableSet(spark, str(tmp_path)).read(COUNTS)) == [
            ("a", 1),
            ("b", 1),
        ]

    def test_fragmented_partitions_are_compacted(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(table_set, "MAX_FOLDERS_PER_PARTITION", 3)
        tables = TableSet(spark, str(tmp_path))
        for name in "abcd":
            apply_counts_change(tables, "append", (name, 1))
        assert len(tables.folders["counts"]) == 2
        tables.compact(COUNTS)
        assert len(tables.folders["counts"]) == 1
        assert collect_sorted_rows(tables.read(COUNTS)) == [
            (name, 1) for name in "abcd"
        ]

    def test_copied_directory_is_self_contained(self, spark, tmp_path):
        apply_counts_change(TableSet(spark, str(tmp_path / "old")), "append", ("a", 1))
        copied_df = TableSet(
            spark, str(shutil.copytree(tmp_path / "old", tmp_path / "new"))
        ).read(COUNTS)
        assert collect_sorted_rows(copied_df) == [("a", 1)]
        assert all("/new/" in path for path in copied_df.inputFiles())


@pytest.fixture
def store(spark, tmp_path):
    search_store = SearchStore(spark, str(tmp_path / "store"), dims=2)
    texts_df = make_texts_df(
        spark, make_text_row(1), make_text_row(2), make_text_row(3)
    )
    search_store.create(texts_df, make_vectors_df(spark, [[1, 0], [0, 1], [1, 1]]))
    return search_store


def get_stored_ids(store):
    contents = SearchStore(store.tables.spark, store.tables.path).contents()
    return [
        [text_id for (text_id,) in collect_sorted_rows(df, "text_id")]
        for df in (contents.texts, contents.vectors)
    ]


def test_constraint_violations_leave_store_unchanged(spark, store):
    valid_vector_row = (4, "m", 2, [1.0, 0.0])
    cases = [
        ("null_text_id", [make_text_row(None)], []),
        ("null_obj_type", [make_text_row(4, obj_type=None)], []),
        ("repeated_text_id", [make_text_row(4), make_text_row(4)], []),
        ("repeated_text_id", [make_text_row(4)], [valid_vector_row, valid_vector_row]),
        ("reused_text_id", [make_text_row(3)], []),
        ("orphan", [make_text_row(5)], [valid_vector_row]),
        ("null_model", [make_text_row(4)], [(4, None, 2, [1.0, 0.0])]),
        ("wrong_length", [make_text_row(4)], [(4, "m", 2, [1.0])]),
        ("not_finite", [make_text_row(4)], [(4, "m", 2, [1.0, math.nan])]),
    ]
    for violation, text_rows, vector_rows in cases:
        with pytest.raises(ConstraintError, match=violation):
            store.append(
                make_texts_df(spark, *text_rows),
                create_local_dataframe(spark, vector_rows, schemas.TEXT_VECTORS),
            )
    assert get_stored_ids(store) == [[1, 2, 3], [1, 2, 3]]


def test_create_is_noop_when_store_exists(spark, store):
    SearchStore(spark, store.tables.path, dims=2).create(
        make_texts_df(spark, make_text_row(9)), make_vectors_df(spark, [])
    )
    assert get_stored_ids(store) == [[1, 2, 3], [1, 2, 3]]


def test_open_fails_on_dimension_mismatch_or_missing_store(spark, store, tmp_path):
    with pytest.raises(ConstraintError, match="2 elements, not 3"):
        SearchStore(spark, store.tables.path, dims=3)
    with pytest.raises(FileNotFoundError):
        SearchStore(spark, str(tmp_path / "nothing"))


def test_cascade_delete_removes_vector_and_prevents_id_reuse(spark, store):
    store.cascade_delete(make_texts_df(spark, make_text_row(3)))
    assert (get_stored_ids(store), store.last_id) == ([[1, 2], [1, 2]], 3)
    with pytest.raises(ConstraintError, match="orphan"):
        store.upsert(make_vectors_df(spark, [[1, 0]], [3]))
    with pytest.raises(ConstraintError, match="reused_text_id"):
        store.upsert(make_vectors_df(spark, []), make_texts_df(spark, make_text_row(3)))


MAINTENANCE_OPERATIONS = {
    "dedupe": lambda store, read: maintenance.dedupe(store),
    "delete": lambda store, read: maintenance.delete_dropped_tables(
        get_latest_crawl(read("describe_rows")), store
    ),
    "merge": lambda store, read: maintenance.merge_results(
        read("staged_vectors"), store
    ),
    "backfill": lambda store, read: maintenance.backfill_vectors(store, "emb-v2"),
}


@pytest.mark.parametrize("job", MAINTENANCE_OPERATIONS)
def test_maintenance_jobs_are_idempotent(spark, awkward_dir, job):
    store = create_seeded_store(spark, awkward_dir)
    snapshots = [collect_sorted_rows(store.contents().joined("full"))]
    for _ in range(2):
        MAINTENANCE_OPERATIONS[job](
            store, lambda name: read_table(spark, awkward_dir, name)
        )
        snapshots.append(collect_sorted_rows(store.contents().joined("full")))
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_merge_quarantines_each_rejected_result_once_with_reason(spark, awkward_dir):
    store = create_seeded_store(spark, awkward_dir)
    for _ in range(2):
        maintenance.merge_results(
            read_table(spark, awkward_dir, "staged_vectors"), store
        )
    rejected_rows = collect_sorted_rows(
        store.tables.read(maintenance.REJECTED_RESULTS), "result_id", "reject_reason"
    )
    assert rejected_rows[:4] == [
        (3, "not_finite"),
        (8, "null_text_id"),
        (9, "orphan"),
        (10, "null_model"),
    ]
    assert len(rejected_rows) == 11


def test_backfill_queues_each_description_without_a_reusable_vector_once(spark, store):
    store.append(
        make_texts_df(
            spark, make_text_row(4), make_text_row(5, "new"), make_text_row(6, "new")
        ),
        make_vectors_df(spark, []),
    )
    maintenance.backfill_vectors(store, "m")
    assert collect_sorted_rows(store.tables.read(maintenance.PENDING_DESCRIPTIONS)) == [
        ("new", 2)
    ]
    assert collect_sorted_rows(store.contents().vectors)[-1] == (4, "m", 2, [1.0, 0.0])
