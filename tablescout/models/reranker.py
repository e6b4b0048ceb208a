"""Rerank search hits with a model trained on labelled questions to identify the target table.

The model scores each table name in a question's hits using the distance of its best hit, its hit
count, and pairs of question and table name tokens. These feature crosses let it learn, for example,
that the Azerbaijani word "hesab" refers to tables named "account".
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    flatten,
    greatest,
    lit,
    log,
    row_number,
    size,
    transform,
    try_divide,
)

from tablescout.functions.text import null_to_empty, tokens
from tablescout.operators.context import attach_texts, is_table
from tablescout.operators.joins import null_safe_join
from tablescout.operators.questions import with_top_k
from tablescout.operators.retrieval import search
from tablescout.session import checkpoint
from tablescout.sources.store import Contents

_QUESTION_TABLE_KEY = ("question_id", "table_name")
_WORD_PAIR_BUCKETS = 1 << 14
_EXAMPLES_PER_TASK = 200_000


def retrieve_candidates(
    questions: DataFrame, store: Contents, n_hits: int = 50
) -> DataFrame:
    """Return each question's nearest texts with their metadata, checkpointed for training and reranking."""
    hits = attach_texts(search(with_top_k(questions, n_hits), store), store.texts)
    return checkpoint(
        hits.select(
            "question_id", "rank", "text_id", "distance", "obj_type", "table_name"
        )
    )


def _build_table_features(hits: DataFrame, questions: DataFrame) -> DataFrame:
    """Build one ``features`` vector per (question, table name) in the hits. All features have a similar scale."""
    tables = hits.groupBy(*_QUESTION_TABLE_KEY).agg(
        F.min("distance").alias("distance"),
        log(F.min("rank")).alias("log_rank"),
        log(count("*")).alias("log_hits"),
        bool_or(is_table()).alias("has_table_item"),
    )
    question_tokens = questions.select(
        "question_id", array_distinct(tokens("question")).alias("asked")
    )
    tables = tables.join(question_tokens, "question_id").withColumn(
        "named", array_distinct(tokens(null_to_empty("table_name")))
    )

    min_distance, max_distance = (
        agg_fn("distance").over(Window.partitionBy("question_id"))
        for agg_fn in (F.min, F.max)
    )
    word_pairs = transform(
        "named",
        lambda name: transform("asked", lambda word: concat_ws(" ", word, name)),
    )
    tables = tables.withColumns(
        {
            "distance_gap": coalesce(
                try_divide(col("distance") - min_distance, max_distance - min_distance),
                lit(0.0),
            ),
            "name_overlap": size(array_intersect("asked", "named"))
            / greatest(size("named"), lit(1)),
            "word_pairs": flatten(word_pairs),
        }
    )
    hashing_tf = HashingTF(
        inputCol="word_pairs",
        outputCol="pair_buckets",
        numFeatures=_WORD_PAIR_BUCKETS,
        binary=True,
    )
    feature_columns = [
        "distance_gap",
        "log_rank",
        "log_hits",
        "has_table_item",
        "name_overlap",
        "pair_buckets",
    ]
    return VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
        hashing_tf.transform(tables)
    )


def fit_reranker(
    hits: DataFrame, labelled_questions: DataFrame, iterations: int = 15
) -> LogisticRegressionModel | None:
    """Train on the candidate hits of questions labelled with ``wanted_table``, or return None if no hit matches."""
    label = (col("table_name") == col("wanted_table")).eqNullSafe(True).cast("double")
    tables = _build_table_features(hits, labelled_questions).join(
        labelled_questions.select("question_id", "wanted_table"), "question_id"
    )
    # Drop questions whose target table was not retrieved, because they provide no ranking signal.
    tables = tables.withColumns(
        {
            "label": label,
            "has_answer": F.max(label).over(Window.partitionBy("question_id")),
        }
    )
    train_df = tables.filter(col("has_answer") > 0).select("features", "label")
    # VectorAssembler lists every hash bucket in the column metadata. Clear it to avoid serializing it with each job.
    train_df = checkpoint(train_df.withMetadata("features", {}))
    if not (n_examples := train_df.count()):
        return None
    estimator = LogisticRegression(
        family="binomial", maxIter=iterations, regParam=5e-4, standardization=False
    )
    return estimator.fit(train_df.coalesce(1 + n_examples // _EXAMPLES_PER_TASK))


def rerank_hits(
    hits: DataFrame, questions: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``score`` and ``new_rank`` to candidate hits. If ``model`` is None, the original order is preserved.

    A table's best hit scores the table's predicted probability, and each subsequent hit scores one less
    than the previous. This diversifies the results: every table appears once before any appears twice.
    """
    if model is None:
        scored = hits.withColumn("score", lit(0.0))
    else:
        table_scores = model.transform(_build_table_features(hits, questions)).select(
            *_QUESTION_TABLE_KEY, vector_to_array("probability")[1].alias("score")
        )
        repeat_penalty = (
            row_number().over(Window.partitionBy(*_QUESTION_TABLE_KEY).orderBy("rank"))
            - 1
        )
        scored = null_safe_join(hits, table_scores, _QUESTION_TABLE_KEY).withColumn(
            "score", col("score") - repeat_penalty
        )
    rank_window = Window.partitionBy("question_id").orderBy(desc("score"), "rank")
    return scored.withColumn("new_rank", row_number().over(rank_window))
