"""Jobs that validate inputs without processing them further.

Each job returns every row with its ``reject_reason`` and writes the rejected rows to a new directory.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tablescout.operators.constraints import is_accepted, validate_vectors
from tablescout.operators.payloads import parse_payloads, validate_items
from tablescout.operators.questions import validate_questions
from tablescout.schemas import INGEST_REQUESTS
from tablescout.session import checkpoint, run_concurrently
from tablescout.sources import files


def validate_and_quarantine_payloads(requests: DataFrame, output: str) -> DataFrame:
    """Flatten ingest requests into items and validate them.

    Under ``output``, writes valid items to ``accepted``, invalid items to ``refused``, and request
    bodies without an item array to ``quarantine``.
    """
    spark = requests.sparkSession
    has_no_items = col("items").isNull()
    payloads = checkpoint(
        parse_payloads(requests.distinct()).withColumn(
            "body", when(has_no_items, col("body"))
        )
    )
    items = validate_items(payloads).drop("received_at")
    tables = {
        "accepted": items.filter(is_accepted()),
        "refused": items.filter(~is_accepted()),
        "quarantine": payloads.filter(has_no_items).select(
            *INGEST_REQUESTS.names, "reject_reason"
        ),
    }
    with files.publishing(spark, output) as staging_dir:
        run_concurrently(
            spark,
            (
                partial(df.write.parquet, f"{staging_dir}/{name}")
                for name, df in tables.items()
            ),
        )
    return spark.read.schema(items.schema).parquet(
        f"{output}/accepted", f"{output}/refused"
    )


def validate_and_quarantine_questions(
    requests: DataFrame, quarantine: str
) -> DataFrame:
    """Parse question requests, and quarantine the malformed ones with their raw body."""
    validated = validate_questions(requests.select("request_id", "body").distinct())
    validated.filter(~is_accepted()).drop("question", "top_k").write.parquet(quarantine)
    return validated


def validate_and_quarantine_results(
    results: DataFrame, dims: int, quarantine: str
) -> DataFrame:
    """Validate new model results against the row-level vector constraints, and quarantine those that fail."""
    validated = validate_vectors(results, dims)
    validated.filter(~is_accepted()).write.parquet(quarantine)
    return validated
