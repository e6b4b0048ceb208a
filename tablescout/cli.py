"""Command-line interface with one subcommand per job. Inputs are Parquet files or directories unless noted."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablescout import schemas
from tablescout.functions.vectors import is_nonzero
from tablescout.jobs import (
    ask,
    audit,
    harvest,
    history,
    indexing,
    ingest,
    maintenance,
    provision,
    reembed,
    training,
)
from tablescout.models.answering import Answerer, FirstLineAnswerer
from tablescout.models.column_types import get_commented_columns
from tablescout.models.embedding import Embedder, HashingEmbedder
from tablescout.models.reranker import retrieve_candidates
from tablescout.models.services import HOSTED_DIMS, hosted_answerer, hosted_embedder
from tablescout.models.word_vectors import WordVectorEmbedder
from tablescout.operators.crawls import get_latest_crawl
from tablescout.operators.numbering import BATCH_SIZE
from tablescout.operators.questions import (
    DEFAULT_TOP_K,
    get_requests_with_embedding,
    with_default_top_k,
)
from tablescout.plans.gold import read_sources
from tablescout.search.space import cosine
from tablescout.session import build_session
from tablescout.sources import catalog as live_catalog
from tablescout.sources import payload_files
from tablescout.sources.database import Database, load_store
from tablescout.sources.index import ENTRIES, VectorIndex
from tablescout.sources.store import TEXTS, VECTORS, SearchStore
from tablescout.sources.table_set import TableSet
from tablescout.streaming import crawls as crawl_streams
from tablescout.streaming import requests as request_streams
from tablescout.streaming import services
from tablescout.streaming.runner import (
    StreamingQueryRunner,
    await_all,
    read_inbox_stream,
)

# A command's keyword-only parameters become its CLI options; those without a default are required.
OPTIONS = {
    "answerer": {"choices": ["first-line", "hosted"], "help": "the answer model"},
    "batch_size": {
        "type": int,
        "help": "a payload is closed once it holds this many items",
    },
    "catalog": {"help": "a catalog of the Spark session"},
    "crawl": {"help": "describe rows"},
    "dims": {"type": int, "help": "the length of every vector"},
    "embedder": {
        "help": "the embedding model: hash[:DIMS], hosted[:DIMS] or learned:FOLDER"
    },
    "export": {"help": "a folder that export-payloads wrote"},
    "inbox": {"help": "a folder in which Parquet files arrive"},
    "index": {"help": "the folder of a vector index"},
    "input_format": {
        "choices": ["parquet", "json"],
        "help": "how the requests are stored",
    },
    "interval": {
        "help": "keep running with this pause, such as '30 seconds'; without it, drain the inbox and stop"
    },
    "label": {"help": "the catalog name to record, if not the session's"},
    "lists": {"type": int, "help": "the number of lists"},
    "location": {"help": "the folder for the tables' data"},
    "merge": {
        "action": "store_true",
        "help": "update known objects instead of storing them again",
    },
    "model": {"help": "the name of the current embedding model"},
    "name": {
        "help": "a query of tablescout.plans as MODULE.FUNCTION, such as search.rank_tables"
    },
    "namespace": {"help": "the namespace to publish in"},
    "namespaces": {"nargs": "+", "help": "the namespaces to crawl, if not all"},
    "output": {"help": "the folder to write"},
    "payloads": {"help": "logged ingest requests"},
    "probes": {"type": int, "help": "the number of lists to search"},
    "progress": {"help": "the folder in which the stream saves its progress"},
    "questions": {"help": "saved questions"},
    "reduced_dims": {"type": int, "help": "the length of the shortened vectors"},
    "requests": {"help": "logged requests"},
    "results": {"help": "new model results"},
    "retrain": {
        "action": "store_true",
        "help": "move an existing index's centroids and refile its vectors",
    },
    "run_id": {
        "help": "a name for this run; a run that the store has seen is not appended again"
    },
    "skip_wordless": {
        "action": "store_true",
        "help": "leave out texts whose vector is all zeros",
    },
    "store": {"help": "the folder of a search store"},
    "strict": {"action": "store_true", "help": "harvest by the strict rules"},
    "table_format": {"help": "the format of the published tables"},
    "tables": {"help": "a folder of input tables named TABLE.parquet"},
    "text": {"help": "the question"},
    "texts": {"help": "texts with their ids"},
    "top_k": {"type": int, "help": "the number of references"},
    "vectors": {"help": "vectors with their texts' ids"},
}


def _embedder(spark: SparkSession, spec: str) -> Embedder:
    kind, _, arg = spec.partition(":")
    if kind == "hash":
        return HashingEmbedder(int(arg)) if arg else HashingEmbedder()
    if kind == "hosted":
        return hosted_embedder(spark, int(arg or HOSTED_DIMS))
    if kind == "learned":
        return WordVectorEmbedder.load(spark, arg)
    raise SystemExit(f"Unknown embedder {spec!r}")


def _create_answerer(spark: SparkSession, name: str) -> Answerer:
    return hosted_answerer(spark) if name == "hosted" else FirstLineAnswerer()


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_saved_questions(spark: SparkSession, path: str) -> DataFrame:
    return with_default_top_k(_read_parquet(spark, path, schemas.SAVED_QUESTIONS))


def _run_streaming_job(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    runner: StreamingQueryRunner,
    job: Callable,
) -> None:
    await_all(job(read_inbox_stream(spark, inbox, schema), runner))


def _provision(
    spark,
    *,
    tables,
    location,
    catalog="spark_catalog",
    namespace="gold",
    table_format="parquet",
):
    """Publish the five documented banking tables."""
    tables_df = provision.provision_gold(
        spark, read_sources(spark, tables), catalog, namespace, location, table_format
    )
    tables_df.show(truncate=False)


def _snapshot(spark, *, output, catalog="spark_catalog", namespaces=None, label=None):
    """Run DESCRIBE on every table in a live catalog and save the raw output as a crawl."""
    live_catalog.snapshot_tables(
        live_catalog.scan_tables(spark, catalog, namespaces), output, label
    )


def _harvest(spark, *, crawl, output, strict=False):
    """Extract metadata items from crawls and write them to a table."""
    harvest.harvest_to_table(
        _read_parquet(spark, crawl, schemas.DESCRIBE_ROWS), output, strict
    )


def _export_payloads(spark, *, crawl, output, batch_size=BATCH_SIZE, strict=False):
    """Export crawls as JSON payloads, never splitting a table across payloads."""
    harvest.harvest_to_payloads(
        _read_parquet(spark, crawl, schemas.DESCRIBE_ROWS), output, batch_size, strict
    )


def _merge_history(spark, *, crawl, output):
    """Merge crawls into the history of column types and comments."""
    history.merge_crawls(
        _read_parquet(spark, crawl, schemas.DESCRIBE_ROWS), TableSet(spark, output)
    )


def _create_store(spark, *, texts, vectors, store, dims):
    """Create a store from existing texts and vectors."""
    contents = _read_parquet(spark, texts, schemas.OBJECT_TEXTS), _read_parquet(
        spark, vectors, schemas.TEXT_VECTORS
    )
    SearchStore(spark, store, dims).create(*contents)


def _ingest(spark, *, requests, store, embedder="hash", input_format="parquet"):
    """Validate, embed and store payloads."""
    readers = {
        "parquet": partial(_read_parquet, schema=schemas.INGEST_REQUESTS),
        "json": payload_files.read_requests,
    }
    model = _embedder(spark, embedder)
    target = SearchStore(spark, store, model.dims)
    ingest.ingest(readers[input_format](spark, requests), target, model)
    ingest.get_ingest_outcomes(target).groupBy("status").sum("n_texts").show()


def _ingest_export(spark, *, export, store, embedder="hash"):
    """Validate, embed and store exported payloads in the order sent."""
    model = _embedder(spark, embedder)
    ingest.ingest_export(
        spark, export, SearchStore(spark, store, model.dims), model
    ).show()


def _ingest_crawl(
    spark, *, crawl, store, embedder="hash", merge=False, run_id=None, strict=False
):
    """Harvest each catalog's latest crawl directly into a store."""
    model = _embedder(spark, embedder)
    crawl_df = get_latest_crawl(_read_parquet(spark, crawl, schemas.DESCRIBE_ROWS))
    target = SearchStore(spark, store, model.dims)
    if merge:
        ingest.upsert_harvest(crawl_df, target, model, strict).groupBy(
            "action"
        ).count().show()
    else:
        ingest.append_harvest(crawl_df, target, model, run_id, strict)


def _ask_question(
    spark,
    *,
    text,
    store,
    top_k=DEFAULT_TOP_K,
    embedder="hash",
    answerer="first-line",
    skip_wordless=False,
):
    """Answer one question and print its references."""
    contents = SearchStore(spark, store).contents()
    result = ask.answer_question(
        text,
        contents,
        _embedder(spark, embedder),
        _create_answerer(spark, answerer),
        top_k,
        skip_wordless,
    )
    print(result.answer, "", result.context, sep="\n")


def _ask(
    spark,
    *,
    requests,
    store,
    output,
    embedder=None,
    answerer="first-line",
    skip_wordless=False,
):
    """Answer logged requests. Without an embedder, requests must include precomputed embeddings."""
    contents = SearchStore(spark, store).contents()
    model = embedder and _embedder(spark, embedder)
    requests_df = _read_parquet(spark, requests, schemas.ASK_REQUESTS)
    ask.ask(
        requests_df,
        contents,
        _create_answerer(spark, answerer),
        TableSet(spark, output),
        model,
        skip_wordless=skip_wordless,
    )


def _search(spark, *, questions, store, output, embedder="hash"):
    """Embed saved questions with the store's model and write their exact nearest neighbors to OUTPUT/hits."""
    inputs = (
        _read_saved_questions(spark, questions),
        SearchStore(spark, store).contents(),
        _embedder(spark, embedder),
    )
    ask.search_by_text(*inputs, TableSet(spark, output)).write.parquet(f"{output}/hits")


def _replay_logs(spark, *, payloads, requests, output, embedder="hash"):
    """Reconstruct each logged question's references as of the time it was asked."""
    logs = _read_parquet(spark, payloads, schemas.INGEST_REQUESTS), _read_parquet(
        spark, requests, schemas.ASK_REQUESTS
    )
    audit.replay_logs(*logs, _embedder(spark, embedder), output)


def _catalog_to_answers(
    spark, *, crawl, requests, output, embedder="hash", answerer="first-line"
):
    """Harvest, ingest and answer in one run."""
    inputs = _read_parquet(spark, crawl, schemas.DESCRIBE_ROWS), _read_parquet(
        spark, requests, schemas.ASK_REQUESTS
    )
    ask.catalog_to_answers(
        *inputs, output, _embedder(spark, embedder), _create_answerer(spark, answerer)
    )


def _export_prompts(spark, *, questions, store, output):
    """Write one JSON prompt per saved question."""
    ask.export_prompts(
        _read_saved_questions(spark, questions),
        SearchStore(spark, store).contents(),
        output,
    )


def _reembed(spark, *, store, output, embedder):
    """Re-embed a store into OUTPUT/store with another model, resuming any interrupted run."""
    reembed.migrate_store(SearchStore(spark, store), _embedder(spark, embedder), output)


def _merge_vectors(spark, *, results, store):
    """Validate new model results and upsert them."""
    merged_df = maintenance.merge_results(
        _read_parquet(spark, results, schemas.STAGED_VECTORS), SearchStore(spark, store)
    )
    merged_df.groupBy("action").count().show()


def _deduplicate(spark, *, store):
    """Deduplicate a store, keeping one text per object."""
    maintenance.dedupe(SearchStore(spark, store))


def _delete_dropped(spark, *, crawl, store):
    """Delete the texts and vectors of tables that were dropped from their catalog."""
    crawl_df = get_latest_crawl(_read_parquet(spark, crawl, schemas.DESCRIBE_ROWS))
    maintenance.delete_dropped_tables(crawl_df, SearchStore(spark, store))


def _backfill(spark, *, store, model):
    """Backfill missing vectors from texts with the same description."""
    maintenance.backfill_vectors(SearchStore(spark, store), model).groupBy(
        "status"
    ).count().show()


def _compact(spark, *, store):
    """Compact a store's texts and vectors to one directory per partition and print the unused directories."""
    tables = SearchStore(spark, store).tables
    for table in (TEXTS, VECTORS):
        tables.compact(table)
    print(*tables.unused_folders(), sep="\n")


def _compact_index(spark, *, index):
    """Compact an updated index to one directory per inverted list and print the unused directories."""
    tables = TableSet(spark, index)
    if ENTRIES.name not in tables.folders:
        raise ValueError(f"There is no index in {index}")
    tables.compact(ENTRIES)
    print(*tables.unused_folders(), sep="\n")


def _build_index(spark, *, store, index, lists=indexing.DEFAULT_LISTS, retrain=False):
    """Train an IVF index over a store's vectors using cosine distance."""
    contents = SearchStore(spark, store).contents()
    target = VectorIndex(spark, index, cosine(contents.dims))
    if retrain and target.exists:
        indexing.retrain_index(contents.vectors, target)
    else:
        indexing.build_ivf_index(contents.vectors, target, lists)


def _search_index(spark, *, questions, index, dims, output, probes=1):
    """Write the approximate nearest neighbors of saved questions."""
    VectorIndex(spark, index, cosine(dims)).search(
        _read_saved_questions(spark, questions), probes
    ).write.parquet(output)


def _train_embedder(spark, *, store, model, output):
    """Distill one of the store's embedding models into a local embedder."""
    training.train_embedder(SearchStore(spark, store).contents(), model, output)


def _train_types(spark, *, store, output):
    """Train a classifier that predicts a column's type category from its embedding."""
    training.train_type_model(
        get_commented_columns(SearchStore(spark, store).contents()), output
    )


def _train_reranker(spark, *, questions, store, output):
    """Train a reranker on labeled questions."""
    labeled_df = _read_saved_questions(spark, questions)
    training.train_reranker(
        retrieve_candidates(labeled_df, SearchStore(spark, store).contents()),
        labeled_df,
        output,
    )


def _train_topics(spark, *, requests, dims, output):
    """Cluster logged questions into topics."""
    questions_df = get_requests_with_embedding(
        _read_parquet(spark, requests, schemas.ASK_REQUESTS)
    )
    training.train_topics(questions_df.filter(is_nonzero()), dims, output)


def _reduce_vectors(spark, *, store, reduced_dims, output):
    """Fit a dimensionality-reducing projection and write the store's projected vectors."""
    contents = SearchStore(spark, store).contents()
    training.reduce_vectors(contents.vectors, contents.dims, reduced_dims, output)


def _load_database(spark, *, store):
    """Load a store into the database named by spark.tablescout.database.url."""
    load_store(SearchStore(spark, store).contents(), Database.configured(spark))


def _stream_ingest(spark, *, inbox, progress, store, embedder="hash", interval=None):
    """Ingest payloads as they arrive."""
    model = _embedder(spark, embedder)
    job = partial(
        services.ingest_stream,
        store=SearchStore(spark, store, model.dims),
        embedder=model,
    )
    _run_streaming_job(
        spark,
        inbox,
        schemas.INGEST_REQUESTS,
        StreamingQueryRunner(progress, interval),
        job,
    )


def _stream_questions(
    spark,
    *,
    inbox,
    progress,
    store,
    output,
    embedder=None,
    answerer="first-line",
    interval=None,
):
    """Answer questions as they arrive."""
    job = partial(
        services.ask_stream,
        store=SearchStore(spark, store).contents(),
        answerer=_create_answerer(spark, answerer),
        output=TableSet(spark, output),
        embedder=embedder and _embedder(spark, embedder),
    )
    _run_streaming_job(
        spark,
        inbox,
        schemas.ASK_REQUESTS,
        StreamingQueryRunner(progress, interval),
        job,
    )


def _stream_vectors(spark, *, inbox, progress, store, index, interval=None):
    """Update an index incrementally as model results arrive."""
    contents = SearchStore(spark, store).contents()
    job = partial(
        services.index_stream,
        texts=contents.texts,
        index=VectorIndex(spark, index, cosine(contents.dims)),
    )
    _run_streaming_job(
        spark,
        inbox,
        schemas.STAGED_VECTORS,
        StreamingQueryRunner(progress, interval),
        job,
    )


def _stream_crawls(spark, *, inbox, progress, output, interval=None):
    """Track which crawled tables are ready to ingest."""
    job = partial(crawl_streams.harvest_stream, output=TableSet(spark, output))
    _run_streaming_job(
        spark,
        inbox,
        schemas.DESCRIBE_ROWS,
        StreamingQueryRunner(progress, interval),
        job,
    )


def _stream_requests(spark, *, inbox, progress, output, interval=None):
    """Track the latest item per object, resent payloads and hourly volume."""

    def start_queries(stream_df: DataFrame, runner: StreamingQueryRunner) -> list:
        items, quarantine, bursts, volume = (
            TableSet(spark, f"{output}/{name}")
            for name in ("items", "quarantine", "bursts", "volume")
        )
        return [
            *request_streams.latest_item_stream(stream_df, runner, items, quarantine),
            *request_streams.resent_payload_stream(stream_df, runner, bursts),
            *request_streams.ingest_volume_stream(stream_df, runner, volume),
        ]

    _run_streaming_job(
        spark,
        inbox,
        schemas.INGEST_REQUESTS,
        StreamingQueryRunner(progress, interval),
        start_queries,
    )


def _run_query(spark, *, name, tables, output=None):
    """Run a named query, and write its result or show its first rows."""
    module_name, _, function_name = name.partition(".")
    result_df = getattr(
        importlib.import_module(f"tablescout.plans.{module_name}"), function_name
    )(spark, tables)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


COMMANDS = {
    "provision": _provision,
    "snapshot": _snapshot,
    "harvest": _harvest,
    "export-payloads": _export_payloads,
    "merge-history": _merge_history,
    "create-store": _create_store,
    "ingest": _ingest,
    "ingest-export": _ingest_export,
    "ingest-crawl": _ingest_crawl,
    "question": _ask_question,
    "ask": _ask,
    "search": _search,
    "replay-logs": _replay_logs,
    "catalog-to-answers": _catalog_to_answers,
    "export-prompts": _export_prompts,
    "reembed": _reembed,
    "merge-vectors": _merge_vectors,
    "dedupe": _deduplicate,
    "delete-dropped": _delete_dropped,
    "backfill": _backfill,
    "compact": _compact,
    "build-index": _build_index,
    "compact-index": _compact_index,
    "search-index": _search_index,
    "train-embedder": _train_embedder,
    "train-types": _train_types,
    "train-reranker": _train_reranker,
    "train-topics": _train_topics,
    "reduce-vectors": _reduce_vectors,
    "load-database": _load_database,
    "follow-ingest": _stream_ingest,
    "follow-questions": _stream_questions,
    "follow-vectors": _stream_vectors,
    "follow-crawls": _stream_crawls,
    "follow-requests": _stream_requests,
    "query": _run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tablescout", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **OPTIONS[parameter.name],
                    **kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one with the recommended settings."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablescout").setLevel(logging.INFO)
    COMMANDS[options.pop("command")](
        SparkSession.getActiveSession() or build_session(), **options
    )
