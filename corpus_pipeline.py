"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample by source.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve the input columns. Empty input yields empty output,
extra columns may be nullable and have any name, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tablescout.llm.decontamination import drop_contaminated
from tablescout.llm.documents import WORD, materialize
from tablescout.llm.jaccard_join import drop_near_duplicates
from tablescout.llm.line_dedup import deduplicate_lines
from tablescout.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
)
from tablescout.llm.quality import drop_low_quality_documents
from tablescout.llm.queries import WEIGHT_CYCLE, read_documents
from tablescout.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality_documents(docs)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one character or word edit of an earlier line, then drop documents with no words left.

    ``n_chars`` is recomputed if present. Duplicate rows are treated as one document and are all retained.
    """
    deduped_df = deduplicate_lines(docs, with_counts=False).filter(
        col("text").rlike(WORD)
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, collapsing its duplicate rows to one."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering copies by ``epoch``. A null source forms its own group."""
    return explode_copies(
        mix_sources(docs, assign_round_robin_weights(docs, WEIGHT_CYCLE))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_duplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
