"""Predict a column's base data type from the embedding of its description.

Predictions fill in missing types. A mismatch with the declared type flags a column
comment that may belong to a different column.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from tablescout.functions.text import ascii_lower, empty_to_null
from tablescout.operators.items import FALLBACK_DESCRIPTION_TEMPLATE
from tablescout.sources.store import Contents


def get_commented_columns(store: Contents) -> DataFrame:
    """Return (text_id, embedding, declared), where ``declared`` is the type's first word, such as 'decimal'.

    Fallback descriptions are excluded because they contain the type and would leak the label.
    """
    is_fallback = col("description").contains(FALLBACK_DESCRIPTION_TEMPLATE % ("", ""))
    declared_type = empty_to_null(
        ascii_lower(regexp_extract("data_type", r"\A[A-Za-z]+", 0))
    )
    columns_df = store.joined().filter((col("obj_type") == "column") & ~is_fallback)
    return columns_df.select("text_id", "embedding", declared_type.alias("declared"))


def _with_vector(columns_df: DataFrame) -> DataFrame:
    return columns_df.withColumn("vector", array_to_vector("embedding"))


def fit_type_model(columns_df: DataFrame, iterations: int = 15) -> PipelineModel | None:
    """Fit a multinomial logistic regression on columns with a declared type, or return None if there are none."""
    train_df = _with_vector(columns_df.dropna(subset="declared"))
    label_indexer = StringIndexer(inputCol="declared", outputCol="label").fit(train_df)
    if not label_indexer.labels:
        return None
    stages = [
        Normalizer(inputCol="vector", outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=iterations, regParam=1e-3),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict_types(columns_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``predicted`` base type, which is null if ``model`` is None."""
    if model is None:
        return columns_df.withColumn("predicted", lit(None).cast("string"))
    return model.transform(_with_vector(columns_df)).select(
        *columns_df.columns, "predicted"
    )
