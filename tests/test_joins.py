"""Tests for the join helpers and the query plan optimizations needed at scale."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, when, xxhash64

from tablescout.operators import crawls, joins
from tablescout.operators.joins import (
    null_safe_join,
    prefilter_by_keys,
    union_all,
    filter_new_rows,
)
from tablescout.plans.inputs import read_latest_crawl
from tablescout.plans.search import rank_tables
from tablescout.session import create_local_dataframe
from tests.support import get_executed_plan, collect_sorted_rows


def test_null_safe_join_matches_null_keys(spark):
    df = create_local_dataframe(spark, [("a",), (None,), ("",)], "key string")
    lookup_df = create_local_dataframe(
        spark, [(None, 1), ("a", 2)], "key string, value int"
    )
    assert collect_sorted_rows(null_safe_join(df, lookup_df, ["key"])) == [
        ("", None),
        ("a", 2),
        (None, 1),
    ]


def test_null_safe_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_key = when(col("id") % 3 > 0, col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id").alias("load")
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow()["count"].to_numpy().max() == 20_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_filter_new_rows_keeps_duplicates_of_new_keys(spark):
    df = create_local_dataframe(spark, [(1,), (5,), (5,)], "id bigint")
    assert collect_sorted_rows(filter_new_rows(df, spark.range(3), "id")) == [
        (5,),
        (5,),
    ]


def test_prefilter_by_keys_applies_only_within_key_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BYTES_WORTH_NARROWING", 0)
    monkeypatch.setattr(joins, "MAX_NARROWING_KEYS", 5)
    spark.range(100).withColumn("name", F.hex("id")).write.parquet(
        str(tmp_path / "table")
    )
    table_df = spark.read.parquet(str(tmp_path / "table"))
    keys_df = create_local_dataframe(
        spark, [(10, "A"), (15, "F"), (None, None)], table_df.schema
    )
    for key_columns in (["id"], ["id", "name"]):
        assert collect_sorted_rows(
            prefilter_by_keys(table_df, keys_df, key_columns)
        ) == [(10, "A"), (15, "F")]
        assert prefilter_by_keys(table_df, keys_df.limit(0), key_columns).isEmpty()
    assert "GreaterThanOrEqual(id,10)" in get_executed_plan(
        prefilter_by_keys(table_df, keys_df, ["id"])
    )
    assert prefilter_by_keys(table_df, table_df, ["id"]) is table_df


def test_unions_of_shuffle_joins_can_be_joined_again(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for name in "abc":
        spark.range(100).selectExpr("id", "id AS value").write.parquet(
            str(tmp_path / name)
        )
    a_df, b_df, c_df = (spark.read.parquet(str(tmp_path / name)) for name in "abc")
    union_df = (
        union_all(a_df, b_df)
        .filter("value IS NOT NULL")
        .join(c_df, "id", "left_semi")
        .select("id", struct("value"))
    )
    joined_df = c_df.join(union_df, "id", "left")
    assert (
        len(
            union_all(
                joined_df.filter("value > 5"), joined_df.filter("value <= 5")
            ).collect()
        )
        == 200
    )


def test_read_latest_crawl_uses_predicate_pushdown_or_falls_back_to_join(
    spark, awkward_dir, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    filtered_df = read_latest_crawl(spark, awkward_dir)
    assert "EqualTo(crawl_date,2025-03-24)" in get_executed_plan(filtered_df)
    monkeypatch.setattr(crawls, "MAX_CATALOGS_IN_FILTER", 1)
    joined_df = read_latest_crawl(spark, awkward_dir)
    assert "Join" in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(filtered_df)
    assert filtered_df.agg(count_distinct("catalog", "crawl_date")).first()[0] == 2


def test_small_hit_set_is_broadcast_to_avoid_shuffling_texts(
    spark, awkward_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(rank_tables(spark, awkward_dir))
    assert "SortMergeJoin" not in plan
    assert "description" not in plan
