"""Point-in-time reconstruction of the search results for logged questions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, hour, lit, struct

from tablescout.jobs.ask import FAILED_REQUESTS, REJECTED_REQUESTS
from tablescout.jobs.ingest import ingest
from tablescout.models.embedding import Embedder, embed_texts
from tablescout.operators.constraints import is_accepted
from tablescout.operators.context import order_tables_first
from tablescout.operators.joins import null_safe_join, union_all
from tablescout.operators.questions import validate_questions
from tablescout.schemas import BIGINT, DOUBLE, INT, record
from tablescout.search.knn import knn_join
from tablescout.search.space import euclidean
from tablescout.session import checkpoint
from tablescout.sources.store import SearchStore
from tablescout.sources.table_set import Table, TableSet

REFERENCES = Table(
    "references",
    record(
        request_id=BIGINT,
        rank=INT,
        position=INT,
        text_id=BIGINT,
        payload_id=BIGINT,
        distance=DOUBLE,
    ),
)


def replay_logs(
    payloads_df: DataFrame, requests_df: DataFrame, embedder: Embedder, output_dir: str
) -> DataFrame:
    """Ingest the payload log into ``output_dir/store`` and search it as of each request's ``asked_at``.

    Text ids increase with ``received_at``, so each point-in-time snapshot is the texts up to some id, and one search
    covers all timestamps. References and rejected requests are written to ``output_dir/questions``, and the references
    are returned. An interrupted replay can be rerun with the same logs; different logs require a new directory.
    """
    spark = payloads_df.sparkSession
    target = SearchStore(spark, f"{output_dir}/store", embedder.dims)
    ingest(payloads_df, target, embedder)
    store = target.contents()
    arrivals_df = payloads_df.select(
        "payload_id", col("received_at").alias("moment")
    ).distinct()
    max_ids_df = (
        store.texts.groupBy("payload_id")
        .agg(F.max("text_id").alias("last_id"))
        .join(arrivals_df, "payload_id")
    )

    validated_df = checkpoint(
        validate_questions(requests_df.drop("embedding").dropDuplicates(["request_id"]))
    )
    questions_df = validated_df.filter(is_accepted()).withColumns(
        {"question_id": col("request_id"), "moment": col("asked_at")}
    )
    embedded_df = checkpoint(
        embed_texts(
            null_safe_join(
                questions_df, _max_ids_as_of(questions_df, max_ids_df), ["moment"]
            ),
            "question",
            embedder,
        )
    )
    hits_df = knn_join(
        embedded_df.filter(col("error").isNull()),
        store.vectors,
        euclidean(store.dims, decimals=6),
    )
    references_df = order_tables_first(
        hits_df.join(store.texts, "text_id")
    ).withColumnRenamed("question_id", "request_id")

    output = TableSet(spark, f"{output_dir}/questions")
    with output.transaction() as txn:
        txn.replace(REFERENCES, references_df)
        txn.replace(REJECTED_REQUESTS, validated_df.filter(~is_accepted()))
        txn.replace(FAILED_REQUESTS, embedded_df.filter(col("error").isNotNull()))
    return output.read(REFERENCES)


def _max_ids_as_of(questions_df: DataFrame, max_ids_df: DataFrame) -> DataFrame:
    """Return the maximum ``last_id`` in ``max_ids_df`` as of each ``moment`` in either input, or 0 if there is none.

    The running maximum is computed within hourly partitions, then across hours using one aggregated row per hour.
    """
    timeline_df = union_all(
        questions_df.select("moment", lit(0).alias("last_id")),
        max_ids_df.select("moment", "last_id"),
    )
    hour_bucket = struct(col("moment").cast("date"), hour("moment"))
    timeline_df = (
        timeline_df.groupBy("moment")
        .agg(F.max("last_id").alias("last_id"))
        .withColumn("hour", hour_bucket)
    )
    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_df = timeline_df.groupBy("hour").agg(
        F.max(F.max("last_id")).over(prior_hours_window).alias("before")
    )
    running_max_df = timeline_df.withColumn(
        "last_id", F.max("last_id").over(Window.partitionBy("hour").orderBy("moment"))
    )
    return null_safe_join(running_max_df, prior_max_df, ["hour"]).select(
        "moment", greatest("last_id", "before").alias("last_id")
    )
