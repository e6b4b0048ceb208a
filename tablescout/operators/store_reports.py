"""Reports on the store's contents: size statistics, duplicate objects and similar columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tablescout.functions.vectors import is_nonzero
from tablescout.operators.joins import null_safe_join, top_n_per_group
from tablescout.operators.questions import with_top_k
from tablescout.schemas import NAMESPACE_KEY, OBJECT_KEY
from tablescout.search.knn import probing_knn_join
from tablescout.search.neighbourhoods import group_within_distance
from tablescout.search.space import cosine
from tablescout.session import checkpoint
from tablescout.sources.store import Contents

# 2**14 HyperLogLog registers give about 0.8% distinct-count error; quantile rank error is at most 1 in 10,000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def profile_store(store: Contents) -> DataFrame:
    """Return row counts and description statistics per catalog and object type.

    Row counts are exact; the distinct description count and length percentiles are approximate.
    """
    texts = store.texts.select(
        "text_id",
        "catalog",
        "obj_type",
        char_length("description").alias("length"),
        when(col("description").isNotNull(), xxhash64("description")).alias(
            "fingerprint"
        ),
    )
    length_percentiles = percentile_approx("length", [0.5, 0.99], _QUANTILE_ACCURACY)
    return (
        texts.join(
            store.vectors.select("text_id", lit(True).alias("has_vector")),
            "text_id",
            "left",
        )
        .groupBy("catalog", "obj_type")
        .agg(
            count("*").alias("n_texts"),
            count("has_vector").alias("n_with_vector"),
            hll_sketch_estimate(hll_sketch_agg("fingerprint", _SKETCH_BITS)).alias(
                "distinct_descriptions"
            ),
            length_percentiles[0].alias("length_p50"),
            length_percentiles[1].alias("length_p99"),
        )
    )


def find_reingested_objects(texts: DataFrame) -> DataFrame:
    """Return the tables and columns stored more than once, with their number of distinct versions."""
    objects = (
        texts.dropna(subset="table_name")
        .groupBy(*OBJECT_KEY)
        .agg(
            count("*").alias("n_texts"),
            F.min("text_id").alias("first_text_id"),
            F.max("text_id").alias("last_text_id"),
            count_distinct(struct("data_type", "description")).alias("n_versions"),
        )
    )
    return objects.filter(col("n_texts") > 1)


def _get_embedded_columns(store: Contents) -> DataFrame:
    return store.joined().filter((col("obj_type") == "column") & is_nonzero())


def find_similar_columns(store: Contents, k: int = 5, probes: int = 5) -> DataFrame:
    """Return each column's ``k`` nearest columns by cosine distance, excluding tables with the same name.

    Fetches ``2 * k`` neighbours per column, with at most ``k`` from any one table. This lets identical
    vectors share one search and still leaves ``k`` neighbours after the column's own table is filtered
    out. The search is approximate and scans ``probes`` inverted lists.
    """
    columns = _get_embedded_columns(store).dropna(subset="table_name")
    columns = checkpoint(
        columns.select("text_id", "embedding", xxhash64("table_name").alias("group_id"))
    )
    queries = columns.withColumnsRenamed(
        {"text_id": "question_id", "group_id": "own_table"}
    )
    hits = probing_knn_join(
        with_top_k(queries, 2 * k), columns, cosine(store.dims), probes, per_group=k
    )
    cross_table_hits = hits.join(queries, "question_id").filter(
        col("group_id") != col("own_table")
    )
    return top_n_per_group(cross_table_hits, ["question_id"], ["rank"], k).select(
        col("question_id").alias("text_id"),
        "rank",
        col("text_id").alias("neighbour_id"),
        "distance",
    )


def find_synonym_column_groups(store: Contents, max_distance: float = 0.1) -> DataFrame:
    """Group each namespace's columns into connected components linked by near-duplicate descriptions."""
    columns = _get_embedded_columns(store).dropna(subset=NAMESPACE_KEY)
    members = group_within_distance(
        columns, NAMESPACE_KEY, cosine(store.dims), max_distance
    )
    members = checkpoint(members.select("text_id", "group_id", "column_name"))
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), count_distinct("column_name").alias("n_names")
    )
    return null_safe_join(members, group_stats, ["group_id"]).drop("column_name")
