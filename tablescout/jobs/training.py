"""Model training jobs. Each job saves its model to a new ``output`` directory."""

import logging

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from tablescout.functions.vectors import is_nonzero
from tablescout.models.column_types import fit_type_model
from tablescout.models.projection import Projection
from tablescout.models.reranker import fit_reranker
from tablescout.models.topics import Topics
from tablescout.models.word_vectors import WordVectorEmbedder
from tablescout.sources import files
from tablescout.sources.store import Contents

log = logging.getLogger(__name__)


def train_embedder(store: Contents, model: str, output: str) -> WordVectorEmbedder:
    """Distill ``model`` into a local embedder, using its stored description embeddings as training data."""
    examples = (
        store.of_model(model).joined().filter(is_nonzero()).dropna(subset="description")
    )
    embedder = WordVectorEmbedder.fit(examples, store.dims, f"{model}-local")
    embedder.save(output)
    return embedder


def train_type_model(columns: DataFrame, output: str) -> PipelineModel | None:
    """Train a column type category classifier on the output of ``column_types.get_commented_columns``."""
    return _save_model(fit_type_model(columns), output)


def train_reranker(
    hits: DataFrame, labelled: DataFrame, output: str
) -> LogisticRegressionModel | None:
    """Train a reranker for ``reranker.retrieve_candidates`` hits on questions labelled with a ``wanted_table``."""
    return _save_model(fit_reranker(hits, labelled), output)


def train_topics(questions: DataFrame, dims: int, output: str) -> Topics:
    """Cluster embedded questions into topics."""
    topics = Topics.fit(questions, dims)
    topics.save(questions.sparkSession, output)
    return topics


def reduce_vectors(
    vectors: DataFrame, dims: int, reduced_dims: int, output: str
) -> DataFrame:
    """Fit a dimensionality reduction, write the ``projection`` and ``vectors`` to ``output``, and return the latter."""
    spark = vectors.sparkSession
    projection = Projection.fit(vectors, dims, reduced_dims)
    reduced = vectors.select("text_id", projection.apply().alias("reduced"))
    with files.publishing(spark, output) as staging_dir:
        projection.save(spark, f"{staging_dir}/projection")
        reduced.write.parquet(f"{staging_dir}/vectors")
    return spark.read.schema(reduced.schema).parquet(f"{output}/vectors")


def _save_model(model: Model | None, output: str) -> Model | None:
    if model is None:
        log.warning(
            "There is nothing to learn from, so no model is written to %s", output
        )
    else:
        model.save(output)
    return model
