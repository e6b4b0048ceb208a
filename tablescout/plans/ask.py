"""Queries that validate and answer questions, as individual steps and as end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.jobs import ask
from tablescout.jobs.audit import replay_logs
from tablescout.jobs.reembed import migrate_store
from tablescout.jobs.screening import validate_and_quarantine_questions
from tablescout.models import answering
from tablescout.models.answering import FirstLineAnswerer
from tablescout.models.embedding import HashingEmbedder
from tablescout.models.services import hosted_answerer, hosted_embedder
from tablescout.operators import context, questions
from tablescout.operators.joins import union_all
from tablescout.operators.retrieval import search
from tablescout.plans.inputs import (
    DIMS,
    create_seeded_store,
    create_output_tables,
    read_store_contents,
    read_saved_questions,
)
from tablescout.schemas import REFERENCE_FIELDS
from tablescout.session import new_work_dir
from tablescout.sources.table_set import TableSet
from tablescout.sources.tables import read_table


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every question request and quarantine malformed requests along with their bodies."""
    validated = validate_and_quarantine_questions(
        read_table(spark, data_dir, "ask_requests"),
        new_work_dir(spark, "refused-requests"),
    )
    return validated.select("request_id", "question", "top_k", "reject_reason")


def table_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each logged question asks for a table rather than a column."""
    requests = questions.get_requests_with_question(
        read_table(spark, data_dir, "ask_requests")
    )
    return questions.detect_table_intent(requests).drop("asked_at")


def repeated_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated questions, whose embeddings and answers are worth caching."""
    return questions.find_repeated_questions(
        read_table(spark, data_dir, "ask_requests")
    )


def render_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every stored text as a line of prompt context."""
    return context.render_hits(read_table(spark, data_dir, "object_texts")).select(
        "text_id", "fq_name", "line"
    )


def ranked_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved question's rendered references in display order (tables first), with fully qualified names."""
    store = read_store_contents(spark, data_dir)
    references = context.build_ranked_references(
        search(read_saved_questions(spark, data_dir), store), store.texts
    )
    return references.select(
        "question_id",
        "position",
        "rank",
        "text_id",
        *REFERENCE_FIELDS,
        "fq_name",
        "line",
    )


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved question with its ordered reference ids and retrieved context."""
    contexts = ask.retrieve_context(
        read_saved_questions(spark, data_dir), read_store_contents(spark, data_dir)
    )
    return contexts.select("question_id", "question", "reference_ids", "context")


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each saved question with the offline model."""
    prompts = context.build_prompts(assemble_context(spark, data_dir))
    return answering.generate_answers(prompts, FirstLineAnswerer()).select(
        "question_id", "question", "answer"
    )


def export_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prompt of every saved question to JSON files and read them back."""
    saved_questions = read_saved_questions(spark, data_dir)
    store = read_store_contents(spark, data_dir)
    return ask.export_prompts(saved_questions, store, new_work_dir(spark, "prompts"))


def ask_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the full request log from the store and return each answer with its supporting references."""
    output = create_output_tables(spark, "answers")
    ask.ask(
        read_table(spark, data_dir, "ask_requests"),
        read_store_contents(spark, data_dir),
        FirstLineAnswerer(),
        output,
    )
    return output.read(ask.ANSWERS).select(
        "request_id", "question", "top_k", "reference_ids", "context", "answer"
    )


def hosted_model_answers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Answer the request log with the session's hosted model, returning an answer or error per request.

    Pass the ``folder`` of an interrupted run to resume it. If the session has no endpoint, this is a dry run
    against the offline stub, where some calls fail and are retried.
    """
    output = TableSet(spark, folder or new_work_dir(spark, "answers"))
    answerer = hosted_answerer(spark, allow_offline=True)
    ask.ask(
        read_table(spark, data_dir, "ask_requests"),
        read_store_contents(spark, data_dir),
        answerer,
        output,
    )
    answers = output.read(ask.ANSWERS).select(
        "request_id", "question", "reference_ids", "answer"
    )
    failures = (
        output.read(ask.FAILED_REQUESTS)
        .groupBy("request_id")
        .agg(F.min("error").alias("error"))
    )
    return union_all(
        answers, failures.join(answers, "request_id", "left_anti"), fill_missing=True
    )


def hosted_model_search(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each saved question's nearest texts, embedding both with the hosted model at full dimensionality.

    The new store is built under ``folder``; pass the same folder to resume an interrupted run.
    Without an endpoint, this is a dry run.
    """
    folder = folder or new_work_dir(spark, "hosted-search")
    embedder = hosted_embedder(spark, allow_offline=True)
    store = migrate_store(
        create_seeded_store(spark, data_dir), embedder, folder
    ).contents()
    output = TableSet(spark, f"{folder}/questions")
    hits = ask.search_by_text(
        read_saved_questions(spark, data_dir), store, embedder, output
    )
    return hits.select("question_id", "rank", "text_id", "distance", *REFERENCE_FIELDS)


def replay_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time references for each logged question, using only data ingested by the time it was asked."""
    logs = (
        read_table(spark, data_dir, name)
        for name in ("ingest_requests", "ask_requests")
    )
    return replay_logs(
        *logs, HashingEmbedder(DIMS), new_work_dir(spark, "replayed-logs")
    )


def catalog_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw crawl to answers, using the same embedder for descriptions and questions."""
    describe_rows = read_table(spark, data_dir, "describe_rows")
    requests = read_table(spark, data_dir, "ask_requests")
    folder = new_work_dir(spark, "run")
    answers = ask.catalog_to_answers(
        describe_rows, requests, folder, HashingEmbedder(DIMS), FirstLineAnswerer()
    )
    return answers.select(
        "request_id", "question", "reference_ids", "context", "answer"
    )
