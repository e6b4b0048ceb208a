"""Tests for loading the store into a database over JDBC, using embedded Derby."""

import threading
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from tablescout import schemas
from tablescout.session import create_local_dataframe
from tablescout.sources.database import TEXTS_TABLE, VECTORS_TABLE, Database, load_store
from tablescout.sources.store import Contents
from tests.support import collect_sorted_rows, make_text_row, make_vectors_df


def contents(spark, descriptions, vector_ids):
    texts_df = create_local_dataframe(
        spark, [make_text_row(*pair) for pair in descriptions], schemas.OBJECT_TEXTS
    )
    return Contents(
        texts_df,
        make_vectors_df(spark, [[text_id, 0.5] for text_id in vector_ids], vector_ids),
        2,
    )


def read_serving_tables(database):
    text_rows = collect_sorted_rows(
        database.read(TEXTS_TABLE), "text_id", "description"
    )
    return text_rows, collect_sorted_rows(database.read(VECTORS_TABLE), "embedding")


@pytest.fixture
def database(spark, tmp_path):
    embedded_db = Database.embedded(spark, str(tmp_path))
    load_store(contents(spark, [(1, "ə" * 40_000), (2, None)], [1, 2]), embedded_db)
    return embedded_db


def test_reload_mirrors_store_and_deduplicates_staged_rows(spark, database):
    assert read_serving_tables(database) == (
        [(1, "ə" * 40_000), (2, None)],
        [("[1.0,0.5]",), ("[2.0,0.5]",)],
    )
    load_store(
        contents(spark, [(2, ""), (3, "it's"), (3, "it's")], [3, 3]),
        database,
        texts_per_transaction=1,
    )
    database.execute([f"INSERT INTO {TEXTS_TABLE} (obj_type) VALUES ('term')"])
    assert read_serving_tables(database) == (
        [(2, ""), (3, "it's"), (4, None)],
        [("[3.0,0.5]",)],
    )


def test_staging_tolerates_locked_sequences_and_duplicate_writes(
    spark, database, monkeypatch
):
    original_append = Database.append

    def append_twice_with_locked_sequences(self, *args):
        with self._connection() as connection:
            connection.createStatement().executeQuery(
                "SELECT MAX(currentvalue) FROM sys.syssequences WITH RR"
            ).next()
            original_append(self, *args)
            original_append(self, *args)

    monkeypatch.setattr(Database, "append", append_twice_with_locked_sequences)
    load_store(contents(spark, [(3, "a"), (4, "b")], [3, 4]), database)
    assert read_serving_tables(database) == (
        [(3, "a"), (4, "b")],
        [("[3.0,0.5]",), ("[4.0,0.5]",)],
    )


@pytest.mark.parametrize(("dims", "indexed"), [(2000, True), (3072, False)])
def test_generates_expected_postgresql_statements(spark, monkeypatch, dims, indexed):
    statements = []
    delete_barrier = threading.Barrier(2, timeout=30)

    def fake_execute(_, transaction):
        statements.extend(transaction)
        if transaction[0].startswith("DELETE"):
            delete_barrier.wait()

    monkeypatch.setattr(Database, "execute", fake_execute)
    monkeypatch.setattr(Database, "has_table", lambda *_: False)
    monkeypatch.setattr(Database, "append", lambda *_: None)
    store = replace(contents(spark, [(5, "a"), (7, "b"), (9, "c")], []), dims=dims)
    load_store(
        store, Database(spark, "jdbc:postgresql:unreachable"), texts_per_transaction=2
    )
    assert (
        "GENERATED BY DEFAULT AS IDENTITY" in statements[0]
        and f"VECTOR({dims})" in statements[1]
    )
    assert "setval(ids, GREATEST(nextval(ids), 9))" in statements[2]
    assert sorted(
        statement for statement in statements if statement.startswith("DELETE")
    ) == [
        f"DELETE FROM object_texts WHERE text_id BETWEEN {-(2**63)} AND 7",
        f"DELETE FROM object_texts WHERE text_id BETWEEN 8 AND {2**63 - 1}",
    ]
    assert ("USING ivfflat (embedding vector_cosine_ops)" in statements[-1]) == indexed


def test_failed_transaction_rolls_back_text_changes(spark, database):
    rows_before = read_serving_tables(database)
    with pytest.raises(Py4JJavaError, match="foreign key"):
        load_store(contents(spark, [(1, "changed")], [1, 9]), database)
    assert read_serving_tables(database) == rows_before


def test_missing_or_unsupported_jdbc_url_raises(spark):
    with pytest.raises(RuntimeError, match="spark.tablescout.database.url"):
        Database.configured(spark)
    with pytest.raises(ValueError, match="Unsupported database 'other'"):
        load_store(contents(spark, [], []), Database(spark, "jdbc:other:name"))
