"""Wrappers for hosted models, whose API calls are slow, billed and can fail.

Inputs are deduplicated and sent from a bounded number of tasks. Responses are checkpointed,
so neither a second action nor a lost executor repeats the calls.
"""

import random
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tablescout.functions.vectors import is_finite
from tablescout.operators.joins import null_safe_join
from tablescout.schemas import STRING, VECTOR, record
from tablescout.session import checkpoint


class TransientModelError(Exception):
    """A retryable failure, such as a timeout, rate limit or outage."""


class InputRejectedError(Exception):
    """A non-retryable failure: the model rejected one of the inputs in the call."""


@dataclass(frozen=True)
class CallPolicy:
    """Retry and concurrency settings. ``tasks`` limits concurrent calls and defaults to the number of cores."""

    attempts: int = 5
    first_wait_seconds: float = 1.0
    tasks: int | None = None

    def apply(
        self, call: Callable[[Sequence[str]], Sequence], inputs: Sequence[str]
    ) -> list[tuple]:
        """Return a (response, error) pair per input. Unexpected exceptions, such as a bad API key, fail the job."""
        for attempt in range(1, self.attempts + 1):
            try:
                return [
                    (response, None)
                    for _, response in zip(inputs, call(inputs), strict=True)
                ]
            except InputRejectedError as exc:
                if len(inputs) == 1:
                    return [(None, f"refused: {exc}")]
                mid = len(inputs) // 2
                return self.apply(call, inputs[:mid]) + self.apply(call, inputs[mid:])
            except TransientModelError as exc:
                if attempt == self.attempts:
                    return [(None, f"unavailable: {exc}")] * len(inputs)
                time.sleep(
                    self.first_wait_seconds
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1.5)
                )
        raise ValueError("attempts must be at least 1")


def _call_model(
    df: DataFrame,
    column: str,
    call: Callable,
    batch_size: int,
    response_type: DataType,
    policy: CallPolicy,
) -> DataFrame:
    """Call the model on the distinct non-null values of ``column`` and return (column, response, error) rows."""
    schema = record(**{column: STRING}, response=response_type, error=STRING)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for inputs in batched(batch[column].to_pylist(), batch_size):
                responses, errors = zip(*policy.apply(call, inputs))
                yield pa.record_batch(
                    [list(inputs), list(responses), list(errors)], schema=arrow_schema
                )

    n_partitions = policy.tasks or df.sparkSession.sparkContext.defaultParallelism
    return (
        df.select(column)
        .dropna()
        .distinct()
        .repartition(n_partitions)
        .mapInArrow(process_partition, schema)
    )


@dataclass(frozen=True)
class HostedEmbedder:
    """An embedder whose ``call`` takes up to ``batch_size`` texts and returns one vector for each."""

    model: str
    dims: int
    call: Callable[[Sequence[str]], Sequence[Sequence[float]]]
    batch_size: int = 128
    policy: CallPolicy = CallPolicy()

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add ``embedding`` or ``error``. Vectors with the wrong dimension or non-finite values are errors."""
        responses = _call_model(
            df, text_column, self.call, self.batch_size, VECTOR, self.policy
        )
        is_valid = ((size("response") == self.dims) & is_finite("response")).eqNullSafe(
            True
        )
        validated = responses.select(
            text_column,
            when(is_valid, col("response")).alias("embedding"),
            coalesce("error", when(~is_valid, "malformed vector")).alias("error"),
        )
        # Force a sort-merge join: vectors can be 100x larger than their texts, so size estimates could trigger a broadcast.
        return null_safe_join(df, checkpoint(validated).hint("merge"), [text_column])


@dataclass(frozen=True)
class HostedAnswerer:
    """An answer model whose ``call`` takes a prompt and returns the output text, if any, and the raw response."""

    call: Callable[[str], tuple[str | None, str]]
    policy: CallPolicy = CallPolicy()
    prompts_per_step: int = 20_000

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Add ``output_text`` and ``raw_response``, or ``error``."""
        prompts, call = checkpoint(prompts), self.call
        response_type = record(output_text=STRING, raw_response=STRING)
        responses = _call_model(
            prompts,
            "prompt",
            lambda batch: [call(batch[0])],
            1,
            response_type,
            self.policy,
        )
        return null_safe_join(
            prompts,
            checkpoint(responses.select("prompt", "response.*", "error")),
            ["prompt"],
        )
