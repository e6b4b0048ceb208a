"""Weighted source mixing using hash-based sampling and histogram-derived thresholds.

Each document gets a deterministic pseudo-random hash (``draw``). A source is repeated for as many full
epochs as fit in its target, and the remainder is sampled from documents whose hash is below a threshold.
The threshold is found from word-count histograms over hash prefixes, which avoids sorting documents and
lets skewed sources be aggregated before the shuffle. All budgets share the same hashes, so their samples are nested.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    size,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablescout.llm.arrays import indices
from tablescout.llm.documents import (
    materialize,
    unique_column_name,
    text_or_empty,
    words_of,
)
from tablescout.operators.joins import null_safe_join, union_all

DRAW_BITS = 60
BUCKET_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.5,),
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``docs`` once per budget, with ``budget``, ``size``, ``source_size``, ``target`` and ``copies`` added.

    Sizes are word counts, and a budget is a multiple of the corpus size. Each budget is allocated by
    ``weights`` (source, weight). A source is capped at ``max_epochs`` times its size, and the excess is
    redistributed. Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Sources without a weight and texts without words are never
    sampled. Rows with the same id and text have the same hash, so they are sampled or skipped together.
    """
    word_count = size(words_of(text_or_empty())).cast("bigint")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - DRAW_BITS
    )
    hashed_docs = materialize(
        docs.select("source", word_count.alias("size"), sample_hash.alias("draw")),
        "draws",
    )

    source_sizes = hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        null_safe_join(source_sizes, weights, ["source"]).fillna({"weight": 0}),
        "sources",
    )
    targets = union_all(
        *(
            _compute_source_targets(sources, budget, max_epochs)
            for budget in sorted(set(budgets))
        )
    )
    plans = materialize(
        null_safe_join(
            targets,
            _find_sampling_thresholds(hashed_docs, targets),
            ["budget", "source"],
        ),
        "mix",
    )

    plan_col_name = unique_column_name(docs, "plan")
    plan = col(plan_col_name)
    docs_with_plan = docs.join(
        plans.select(struct("*").alias(plan_col_name)),
        col("source").eqNullSafe(plan["source"]),
    )
    copies = plan["epochs"] + (sample_hash < plan["threshold"]).cast("int")
    return docs_with_plan.withColumns(
        {
            "budget": plan["budget"],
            "size": word_count,
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": when(text_or_empty().rlike(r"\S"), copies).otherwise(0),
        }
    ).drop(plan_col_name)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each ``mix_sources`` row ``copies`` times, with a zero-based ``epoch``."""
    return mixed_docs.withColumn("epoch", explode(indices(col("copies"))))


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (source, weight) rows, assigning ``weight_cycle`` round-robin in code point order, nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    position_cols = {"part": spark_partition_id(), "row": monotonically_increasing_id()}
    indexed_sources = materialize(
        sorted_sources.withColumns(position_cols), "source-order"
    )
    partition_stats = indexed_sources.groupBy("part").agg(
        count("*").alias("n"), F.min("row").alias("first_row")
    )
    offset = F.sum("n").over(Window.orderBy("part")) - col("n") - col("first_row")
    cycle_index = (col("row") + col("offset")) % len(weight_cycle)
    weight = lit([float(weight) for weight in weight_cycle])[cycle_index]
    return indexed_sources.join(
        partition_stats.select("part", offset.alias("offset")), "part"
    ).select("source", weight.alias("weight"))


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and a remainder of ``missing`` words.

    Uses water-filling: the words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    source_size = col("source_size")
    weight = col("weight")
    max_words = source_size * max_epochs

    def compute_next_level(level: float) -> float:
        is_capped = max_words <= weight * level
        remaining_budget = F.sum(
            source_size * budget - when(is_capped, max_words).otherwise(0)
        )
        return (
            sources.agg(
                try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
            ).first()[0]
            or 0.0
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    target = least(max_words, weight * level)
    epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    return sources.select(
        lit(float(budget)).alias("budget"),
        "source",
        source_size,
        target.alias("target"),
        epochs.cast("int").alias("epochs"),
        greatest(target - epochs * source_size, lit(0)).alias("missing"),
    )


def _find_sampling_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (budget, source, threshold) rows where the word count below the hash threshold is closest to ``missing``.

    Each pass refines only the bucket where the cumulative sum crosses the target, until it holds one distinct hash.
    """

    def hash_prefix(n_bits: int) -> Column:
        return shiftright("draw", DRAW_BITS - n_bits)

    bucket_words = col("words")
    remaining_words = col("missing")
    preceding_words = (
        F.sum(bucket_words).over(
            Window.partitionBy("budget", "source").orderBy("bucket")
        )
        - bucket_words
    )
    boundary = targets.withColumn("bucket", lit(0).cast("bigint"))
    for prefix_bits in range(0, DRAW_BITS, BUCKET_BITS):
        target_buckets = boundary.select("budget", "source", "bucket", remaining_words)
        bucket_docs = null_safe_join(
            hashed_docs.withColumn("bucket", hash_prefix(prefix_bits)),
            target_buckets,
            ["source", "bucket"],
            "inner",
        )
        histogram = bucket_docs.groupBy(
            "budget",
            "source",
            remaining_words,
            hash_prefix(prefix_bits + BUCKET_BITS).alias("bucket"),
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        next_boundary = histogram.withColumn(
            "missing", remaining_words - preceding_words
        ).filter((remaining_words >= 0) & (remaining_words < bucket_words))
        boundary = materialize(next_boundary, "boundary")
        if boundary.filter(col("lowest") < col("highest")).isEmpty():
            break
    return boundary.select(
        "budget",
        "source",
        (col("lowest") + (2 * remaining_words > bucket_words).cast("int")).alias(
            "threshold"
        ),
    )
