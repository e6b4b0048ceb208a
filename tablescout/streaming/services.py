"""Streaming versions of the ingest, ask and index jobs.

Each micro-batch runs the corresponding batch job. Those jobs record their processed inputs in the same
transaction as their results, so duplicate rows and replayed batches take effect exactly once
and the streams themselves are stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablescout.jobs.ask import ask
from tablescout.jobs.indexing import update_index
from tablescout.jobs.ingest import ingest
from tablescout.models.answering import Answerer
from tablescout.models.embedding import Embedder
from tablescout.sources.index import VectorIndex
from tablescout.sources.store import Contents, SearchStore
from tablescout.sources.table_set import TableSet
from tablescout.streaming.runner import StreamingQueryRunner


def ingest_stream(
    requests: DataFrame,
    runner: StreamingQueryRunner,
    store: SearchStore,
    embedder: Embedder,
) -> list[StreamingQuery]:
    """Ingest payloads as they arrive."""
    return [
        runner.start(
            "ingest", requests, lambda batch_df: ingest(batch_df, store, embedder)
        )
    ]


def ask_stream(
    requests: DataFrame,
    runner: StreamingQueryRunner,
    store: Contents,
    answerer: Answerer,
    output: TableSet,
    embedder: Embedder | None = None,
) -> list[StreamingQuery]:
    """Answer questions as they arrive, using the store snapshot from when the stream started."""
    return [
        runner.start(
            "ask",
            requests,
            lambda batch_df: ask(batch_df, store, answerer, output, embedder),
        )
    ]


def index_stream(
    results: DataFrame,
    runner: StreamingQueryRunner,
    texts: DataFrame,
    index: VectorIndex,
) -> list[StreamingQuery]:
    """Update the index as embedding results arrive, keeping its centroids fixed."""
    centroids = index.centroids()
    return [
        runner.start(
            "index",
            results,
            lambda batch_df: update_index(batch_df, texts, index, centroids),
        )
    ]
