"""Tests that streaming jobs handle late data, duplicates and a crash between batch write and checkpoint commit."""

import json
from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tablescout import schemas
from tablescout.jobs import ask, indexing, ingest
from tablescout.jobs.maintenance import REJECTED_RESULTS
from tablescout.models.answering import FirstLineAnswerer
from tablescout.models.embedding import HashingEmbedder
from tablescout.search.clustering import Centroids
from tablescout.search.space import cosine
from tablescout.session import create_local_dataframe
from tablescout.sources.index import VectorIndex
from tablescout.sources.store import Contents, SearchStore
from tablescout.sources.table_set import TableSet
from tablescout.streaming import crawls, requests, services
from tablescout.streaming.runner import (
    StreamingQueryRunner,
    await_all,
    read_inbox_stream,
)
from tests.support import (
    NOON,
    make_describe_rows,
    item,
    make_payload,
    collect_sorted_rows,
    make_text_row,
    make_vectors_df,
    write_parquet,
)


class CrashingRunner(StreamingQueryRunner):
    """Runner that fails each query after it writes a micro-batch, so that a restart replays the batch."""

    def start(self, name, stream, write):
        def write_then_crash(batch_df):
            write(batch_df)
            raise RuntimeError("crash")

        return super().start(name, stream, write_then_crash)


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Return a function that writes rows to the inbox and runs a streaming job on them.

    With ``crash=True``, an initial run fails before committing its checkpoint, so the micro-batch is replayed.
    """
    configure({"spark.sql.shuffle.partitions": "2"})
    inbox_dir = tmp_path / "inbox"
    checkpoint_dir = str(tmp_path / "progress")

    def run_job(job, schema, rows, crash=False):
        write_parquet(
            inbox_dir / f"{len(list(inbox_dir.glob('*')))}.parquet", rows, schema
        )
        if crash:
            with pytest.raises(StreamingQueryException, match="crash"):
                await_all(
                    job(
                        read_inbox_stream(spark, str(inbox_dir), schema),
                        CrashingRunner(checkpoint_dir),
                    )
                )
        await_all(
            job(
                read_inbox_stream(spark, str(inbox_dir), schema),
                StreamingQueryRunner(checkpoint_dir),
            )
        )

    return run_job


@pytest.fixture
def output(spark, tmp_path):
    return TableSet(spark, str(tmp_path / "output"))


def at(hours):
    return NOON + timedelta(hours=hours)


def test_payloads_are_ingested_exactly_once_with_stable_ids(spark, deliver, tmp_path):
    store = SearchStore(spark, str(tmp_path / "store"), 8)
    job = partial(services.ingest_stream, store=store, embedder=HashingEmbedder(8))
    first_batch = [(5, at(5), make_payload(item("a"), item("b"))), (6, at(6), "{")]
    deliver(job, schemas.INGEST_REQUESTS, first_batch, crash=True)
    deliver(
        job,
        schemas.INGEST_REQUESTS,
        [*first_batch, (1, at(1), make_payload(item("late")))],
    )
    assert collect_sorted_rows(
        store.contents().joined("full"), "text_id", "description"
    ) == [(1, "a"), (2, "b"), (3, "late")]
    assert collect_sorted_rows(
        store.tables.read(ingest.FAILED_PAYLOADS), "payload_id", "cause"
    ) == [(6, "not_object")]


def test_questions_are_answered_exactly_once(spark, deliver, output):
    store = Contents(
        create_local_dataframe(spark, [make_text_row(1)], schemas.OBJECT_TEXTS),
        make_vectors_df(spark, [[1, 0]]),
        2,
    )
    job = partial(
        services.ask_stream, store=store, answerer=FirstLineAnswerer(), output=output
    )
    request_rows = [
        (n, at(n), json.dumps({"question": "q"}), [1.0, 1.0]) for n in (1, 2)
    ]
    deliver(job, schemas.ASK_REQUESTS, request_rows[1:], crash=True)
    deliver(job, schemas.ASK_REQUESTS, request_rows)
    assert collect_sorted_rows(
        output.read(ask.ANSWERS), "request_id", "reference_ids"
    ) == [(1, [1]), (2, [1])]


def test_index_keeps_latest_result_per_text_in_one_inverted_list(
    spark, deliver, tmp_path
):
    index = VectorIndex(spark, str(tmp_path / "index"), cosine(2))
    centroids = Centroids(cosine(2), np.array([10, 20]), np.eye(2))
    indexing.build_ivf_index(
        make_vectors_df(spark, [[1, 0]] * 3), index, centroids=centroids
    )
    job = partial(
        services.index_stream, texts=spark.range(1, 4).toDF("text_id"), index=index
    )
    newer_results = [
        (1, 1, "m", 2, [0.0, 1.0], at(9)),
        (2, 2, "m", 2, [0.0, 0.0], at(9)),
        (3, 7, "m", 2, [1.0, 1.0], at(9)),
    ]
    deliver(job, schemas.STAGED_VECTORS, newer_results, crash=True)
    deliver(
        job,
        schemas.STAGED_VECTORS,
        [(4, 1, "m", 2, [1.0, 0.0], at(1)), (5, 2, "m", 2, [1.0, 0.0], at(1))],
    )
    assert collect_sorted_rows(index.lists(), "text_id", "list_id", "result_id") == [
        (1, 20, 1),
        (3, 10, None),
    ]
    assert collect_sorted_rows(
        index.tables.read(REJECTED_RESULTS), "result_id", "reject_reason"
    ) == [(3, "orphan")]


def test_table_becomes_ready_when_second_describe_output_arrives(deliver, output):
    rows = make_describe_rows(
        "wide", [(f"c{n}", "int", None) for n in range(130)], "Enli"
    )
    job = partial(crawls.harvest_stream, output=output)
    status_columns = ("status", "n_column_items", "table_comment")
    deliver(job, schemas.DESCRIBE_ROWS, rows[:100])
    assert collect_sorted_rows(output.read(crawls.TABLE_STATUS), *status_columns) == [
        ("incomplete", 0, None)
    ]
    deliver(job, schemas.DESCRIBE_ROWS, rows[90:], crash=True)
    assert collect_sorted_rows(output.read(crawls.TABLE_STATUS), *status_columns) == [
        ("ready", 130, "Enli")
    ]


def test_late_item_is_counted_but_does_not_overwrite_newer_item(
    spark, deliver, output, tmp_path
):
    quarantine = TableSet(spark, str(tmp_path / "quarantine"))
    job = partial(requests.latest_item_stream, output=output, quarantine=quarantine)
    first_batch = [
        (1, at(9), make_payload(item("new", table_name="t"))),
        (2, at(9), "[]"),
    ]
    deliver(job, schemas.INGEST_REQUESTS, first_batch, crash=True)
    deliver(
        job,
        schemas.INGEST_REQUESTS,
        [*first_batch, (3, at(1), make_payload(item("old", table_name="t")))],
    )
    assert collect_sorted_rows(
        output.read(requests.LATEST_ITEMS), "description", "n_received"
    ) == [("new", 2)]
    assert collect_sorted_rows(
        quarantine.read(requests.INVALID_PAYLOADS), "payload_id", "body"
    ) == [(2, "[]")]


def test_late_payload_merges_two_bursts(deliver, output):
    job = partial(requests.resent_payload_stream, output=output)
    deliver(
        job,
        schemas.INGEST_REQUESTS,
        [(n, at(hours), "same") for n, hours in enumerate([0, 1, 49, 50, 99])],
    )
    assert collect_sorted_rows(
        output.read(requests.BURSTS), "first_payload_id", "n_payloads"
    ) == [(0, 2), (2, 2)]
    deliver(
        job,
        schemas.INGEST_REQUESTS,
        [(9, at(25), "same"), (0, at(0), "same")],
        crash=True,
    )
    assert collect_sorted_rows(output.read(requests.BURSTS).drop("digest")) == [
        (0, 5, at(0), at(50))
    ]


def test_late_payload_updates_its_hourly_aggregate(spark, deliver, output):
    job = partial(requests.ingest_volume_stream, output=output)
    original_conf = spark.conf.getAll
    first_batch = [(1, at(0), make_payload(item("əə"), item("b"))), (2, at(500), None)]
    deliver(job, schemas.INGEST_REQUESTS, first_batch)
    deliver(
        job, schemas.INGEST_REQUESTS, [*first_batch, (3, at(0.99), "{}")], crash=True
    )
    assert collect_sorted_rows(output.read(requests.HOURLY_STATS)) == [
        (at(0), 2, 1, 2, 3),
        (at(500), 1, 1, 0, 0),
    ]
    assert spark.conf.getAll == original_conf
