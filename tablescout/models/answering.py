"""Answer generation models."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, substring_index

from tablescout.functions.text import empty_to_null


class Answerer(Protocol):
    """Completes prompts. Answers are published in batches of ``prompts_per_step``, or all at once if it is None."""

    prompts_per_step: int | None

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Add ``output_text`` and ``raw_response``, or ``error`` for rows where the model fails.

        The input has ``prompt`` and ``context`` columns. Re-evaluating the result must return the same rows.
        """


def generate_answers(prompts: DataFrame, answerer: Answerer) -> DataFrame:
    """Add ``answer`` and ``error``, falling back to the raw response when there is no output text."""
    answer = coalesce(empty_to_null("output_text"), "raw_response")
    return (
        answerer.complete(prompts)
        .withColumn("answer", answer)
        .drop("output_text", "raw_response")
    )


class FirstLineAnswerer:
    """A deterministic, offline answerer that returns the first line of the context."""

    NO_MATCH = "no match"
    prompts_per_step = None

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Add the first line of the context as ``output_text``, with a constant ``raw_response`` as the fallback."""
        response_columns = {
            "output_text": substring_index("context", "\n", 1),
            "raw_response": lit(self.NO_MATCH),
            "error": lit(None).cast("string"),
        }
        return prompts.withColumns(response_columns)
