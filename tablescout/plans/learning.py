"""Queries that train a model on the store or the questions, save it and apply it.

Supervised models hold out a fifth of the rows from training to measure how well they generalise.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, lit, when

from tablescout.functions.vectors import cosine_similarity, is_nonzero
from tablescout.jobs import training
from tablescout.models import column_types, reranker
from tablescout.operators.questions import get_requests_with_embedding
from tablescout.plans.inputs import (
    CURRENT_MODEL,
    DIMS,
    read_store_contents,
    read_saved_questions,
)
from tablescout.session import checkpoint, new_work_dir
from tablescout.sources.tables import read_table


def _is_holdout(split_key: Column) -> Column:
    return split_key % 5 == 0


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the logged questions into 20 topics."""
    questions = checkpoint(
        get_requests_with_embedding(read_table(spark, data_dir, "ask_requests")).filter(
            is_nonzero()
        )
    )
    topic_model = training.train_topics(questions, DIMS, new_work_dir(spark, "topics"))
    return topic_model.assign(questions).withColumnRenamed("question_id", "request_id")


def rerank_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a reranker on the labelled questions and apply it to the hits of all saved questions."""
    questions = read_saved_questions(spark, data_dir)
    is_holdout = _is_holdout(col("question_id"))
    candidates = reranker.retrieve_candidates(
        questions, read_store_contents(spark, data_dir)
    )
    model = training.train_reranker(
        candidates, questions.filter(~is_holdout), new_work_dir(spark, "reranker")
    )
    return reranker.rerank_hits(
        candidates, questions.drop("wanted_table"), model
    ).select(
        "question_id",
        "text_id",
        is_holdout.alias("held_out"),
        col("rank").alias("old_rank"),
        "score",
        "new_rank",
    )


def predict_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on column embeddings and predict the data type category of every commented column."""
    columns = column_types.get_commented_columns(read_store_contents(spark, data_dir))
    columns = checkpoint(columns.withColumn("held_out", _is_holdout(col("text_id"))))
    model = training.train_type_model(
        columns.filter(~col("held_out")), new_work_dir(spark, "type-model")
    )
    return column_types.predict_types(columns, model).select(
        "text_id", "declared", "held_out", "predicted"
    )


def train_text_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distil the current model into a local embedder and compare their embeddings for every description."""
    store = read_store_contents(spark, data_dir).of_model(CURRENT_MODEL)
    texts = store.texts.dropna(subset="description").withColumn(
        "held_out", _is_holdout(char_length("description"))
    )
    train_store = replace(store, texts=texts.filter(~col("held_out")))
    embedder = training.train_embedder(
        train_store, CURRENT_MODEL, new_work_dir(spark, "embedder")
    )

    targets = store.vectors.filter(is_nonzero()).select(
        "text_id", col("embedding").alias("target")
    )
    predictions = embedder.embed(
        texts.join(targets.hint("merge"), "text_id", "left"), "description"
    )
    similarity = when(
        col("target").isNotNull(),
        coalesce(cosine_similarity("embedding", "target"), lit(0.0)),
    )
    return predictions.select(
        "text_id", "held_out", "embedding", similarity.alias("similarity")
    )
