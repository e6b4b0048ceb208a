"""Batch question answering over the search store."""

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, size, when
from pyspark.sql.types import ArrayType

from tablescout.functions.vectors import is_nonzero, is_finite
from tablescout.jobs.ingest import append_harvest
from tablescout.models.answering import Answerer, generate_answers
from tablescout.models.embedding import Embedder, embed_texts
from tablescout.operators.constraints import is_accepted
from tablescout.operators.context import (
    DEFAULT_INSTRUCTIONS,
    assemble_context,
    attach_texts,
    build_prompts,
    build_ranked_references,
)
from tablescout.operators.crawls import get_latest_crawl
from tablescout.operators.joins import union_all, filter_new_rows
from tablescout.operators.questions import DEFAULT_TOP_K, validate_questions
from tablescout.schemas import (
    ASK_REQUESTS,
    BIGINT,
    INT,
    REFERENCE_FIELDS,
    STRING,
    TIMESTAMP,
    record,
)
from tablescout.search.knn import knn_join
from tablescout.search.space import euclidean
from tablescout.session import (
    limit_batch_size,
    checkpoint,
    split_into_chunks,
    create_local_dataframe,
    new_work_dir,
)
from tablescout.sources import files
from tablescout.sources.store import Contents, SearchStore
from tablescout.sources.table_set import Table, TableSet

ANSWERS = Table(
    "answers",
    record(
        request_id=BIGINT,
        asked_at=TIMESTAMP,
        question=STRING,
        top_k=INT,
        reference_ids=ArrayType(BIGINT),
        references=ArrayType(record(**dict.fromkeys(REFERENCE_FIELDS, STRING))),
        context=STRING,
        answer=STRING,
    ),
)
REJECTED_REQUESTS = Table(
    "refused_requests",
    record(request_id=BIGINT, asked_at=TIMESTAMP, body=STRING, reject_reason=STRING),
)
# One row per attempt in which a model call failed. The request is retried the next time it is submitted.
FAILED_REQUESTS = Table(
    "failed_requests",
    record(request_id=BIGINT, asked_at=TIMESTAMP, body=STRING, error=STRING),
)
UNEMBEDDED_QUESTIONS = Table(
    "unembedded_questions", record(question_id=BIGINT, question=STRING, error=STRING)
)

PROMPTS_SCHEMA = record(
    question_id=BIGINT,
    n_references=INT,
    context=STRING,
    instructions=STRING,
    prompt=STRING,
)

# Spark sizes batches by row count. Thousands of high-dimensional vectors would buffer hundreds of megabytes per task.
VECTOR_BYTES_PER_BATCH = 4 << 20


def retrieve_context(
    questions_df: DataFrame, store: Contents, decimals: int | None = None
) -> DataFrame:
    """Attach each question's ``top_k`` nearest texts as references and context, with tables ordered first."""
    hits_df = knn_join(questions_df, store.vectors, euclidean(store.dims, decimals))
    return assemble_context(
        questions_df.drop("embedding"), build_ranked_references(hits_df, store.texts)
    )


def ask(
    requests_df: DataFrame,
    store: Contents,
    answerer: Answerer,
    output: TableSet,
    embedder: Embedder | None = None,
    instructions: str = DEFAULT_INSTRUCTIONS,
    skip_wordless: bool = False,
) -> None:
    """Answer the requests not yet answered or rejected in ``output``, and append the results to it.

    Without an ``embedder``, requests must include a precomputed embedding. With one, questions are
    embedded here and compared only with that model's vectors, rounding distances to six decimals so
    that ties are stable. The answer model is called even for questions without references. Answers
    are committed per chunk, so restarting an interrupted job repeats at most one chunk of its calls.

    ``skip_wordless`` excludes zero vectors, which would otherwise rank above weak but relevant matches.
    """
    if embedder:
        store = store.searchable_by(embedder.model)
    if skip_wordless:
        store = replace(store, vectors=store.vectors.filter(is_nonzero()))
    processed_ids_df = union_all(
        *(
            output.read(table).select("request_id")
            for table in (ANSWERS, REJECTED_REQUESTS)
        )
    )
    pending_df = filter_new_rows(
        requests_df.drop("embedding") if embedder else requests_df,
        processed_ids_df,
        "request_id",
    )
    validated_df = validate_questions(pending_df.dropDuplicates(["request_id"]))
    if embedder is None:
        validated_df = validated_df.withColumn(
            "reject_reason",
            coalesce("reject_reason", _embedding_reject_reason(store.dims)),
        )
    validated_df = checkpoint(validated_df)

    questions_df = validated_df.filter(is_accepted()).withColumn(
        "question_id", col("request_id")
    )
    if embedder is None:
        embedded_df = questions_df.withColumn("error", lit(None).cast("string"))
        contexts_df = retrieve_context(questions_df, store)
    else:
        embedded_df = embed_texts(questions_df, "question", embedder)
        contexts_df = retrieve_context(
            _filter_succeeded(embedded_df), store, decimals=6
        )
    prompts_df = build_prompts(contexts_df, instructions)
    chunk_size = answerer.prompts_per_step
    chunks = (
        split_into_chunks(checkpoint(prompts_df), "prompt", chunk_size)
        if chunk_size
        else [prompts_df]
    )

    for chunk_index, chunk_df in enumerate(chunks or [prompts_df.limit(0)]):
        answers_df = generate_answers(chunk_df, answerer)
        failed_df = _filter_failed(answers_df)
        with output.transaction() as txn:
            if chunk_index == 0:
                txn.append(REJECTED_REQUESTS, validated_df.filter(~is_accepted()))
                failed_df = union_all(_filter_failed(embedded_df), failed_df)
            txn.append(ANSWERS, _filter_succeeded(answers_df))
            txn.append(FAILED_REQUESTS, failed_df)


def _embedding_reject_reason(dims: int) -> Column:
    is_valid = (size("embedding") == dims) & is_finite("embedding")
    return when(col("embedding").isNull(), "no_embedding").when(
        ~is_valid, "bad_embedding"
    )


def _filter_succeeded(results_df: DataFrame) -> DataFrame:
    return results_df.filter(col("error").isNull()).drop("error")


def _filter_failed(results_df: DataFrame) -> DataFrame:
    return results_df.filter(col("error").isNotNull()).select(
        *FAILED_REQUESTS.schema.names
    )


def answer_question(
    question: str,
    store: Contents,
    embedder: Embedder,
    answerer: Answerer,
    top_k: int = DEFAULT_TOP_K,
    skip_wordless: bool = False,
) -> Row:
    """Answer a single question via ``ask`` and return a row with its ``answer``, ``references`` and ``context``."""
    spark = store.texts.sparkSession
    body = json.dumps({"question": question, "top_k": top_k})
    output = TableSet(spark, new_work_dir(spark, "answer"))
    request_df = create_local_dataframe(spark, [(1, None, body, None)], ASK_REQUESTS)
    ask(request_df, store, answerer, output, embedder, skip_wordless=skip_wordless)
    if answer_row := output.read(ANSWERS).first():
        return answer_row
    *_, reason = (
        output.read(REJECTED_REQUESTS).first() or output.read(FAILED_REQUESTS).first()
    )
    raise ValueError(f"The question was not answered: {reason}")


def search_by_text(
    questions_df: DataFrame, store: Contents, embedder: Embedder, output: TableSet
) -> DataFrame:
    """Embed (question_id, question, top_k) rows with the store's model and return their hits joined to the texts.

    Questions that fail to embed are written to ``output`` with their error, overwriting those from any previous run.
    """
    vectors_df = store.searchable_by(embedder.model).vectors
    embedded_df = embed_texts(questions_df, "question", embedder)
    with output.transaction() as txn:
        txn.replace(UNEMBEDDED_QUESTIONS, embedded_df.filter(col("error").isNotNull()))
    space = euclidean(store.dims, decimals=6)
    # Checkpoint to force the search to run while the batch size limit is in effect.
    with limit_batch_size(
        questions_df.sparkSession, max(1, space.rows_in(VECTOR_BYTES_PER_BATCH))
    ):
        return checkpoint(
            attach_texts(
                knn_join(_filter_succeeded(embedded_df), vectors_df, space), store.texts
            )
        )


def catalog_to_answers(
    crawl_df: DataFrame,
    requests_df: DataFrame,
    output_dir: str,
    embedder: Embedder,
    answerer: Answerer,
) -> DataFrame:
    """Harvest the latest crawls into ``output_dir/store``, answer the requests from it and return the answers.

    Rerunning with the same directory resumes the job: the harvest is stored once and no request is answered twice.
    """
    spark = crawl_df.sparkSession
    store = SearchStore(spark, f"{output_dir}/store", embedder.dims)
    output = TableSet(spark, f"{output_dir}/answers")
    if not store.exists:
        append_harvest(get_latest_crawl(crawl_df), store, embedder)
    ask(requests_df, store.contents(), answerer, output, embedder)
    return output.read(ANSWERS)


def export_prompts(
    questions_df: DataFrame,
    store: Contents,
    output: str,
    instructions: str = DEFAULT_INSTRUCTIONS,
) -> DataFrame:
    """Write one JSON record per prompt to the new directory ``output``, for use with a batch inference API."""
    prompts_df = build_prompts(
        retrieve_context(questions_df, store), instructions
    ).withColumns(
        {"n_references": size("reference_ids"), "instructions": lit(instructions)}
    )
    with files.publishing(questions_df.sparkSession, output) as staging_dir:
        prompts_df.select(*PROMPTS_SCHEMA.names).write.json(staging_dir)
    return questions_df.sparkSession.read.schema(PROMPTS_SCHEMA).json(output)
