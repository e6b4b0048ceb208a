"""Foreign key hints, written in column comments as ``(table.column)``.

Every operator expects one crawl per catalog. Hints are resolved within their own namespace, ignoring
ASCII case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
    substring_index,
    to_json,
    when,
)

from tablescout.functions.text import ascii_lower
from tablescout.operators import graph
from tablescout.operators.crawls import is_plain_describe
from tablescout.operators.joins import null_safe_join
from tablescout.schemas import NAMESPACE_KEY, TABLE_KEY
from tablescout.session import checkpoint

HINT_PATTERN = r"\(([A-Za-z0-9_]++\.[A-Za-z0-9_]++)\)"

_TARGET_TABLE_KEY = (*NAMESPACE_KEY, "target_table")


def extract_key_hints(crawl: DataFrame) -> DataFrame:
    """Return one row per column and distinct hint, with the target table and column names lowercased."""
    hints = crawl.filter(is_plain_describe() & col("comment").contains("(")).withColumn(
        "hint", explode(regexp_extract_all("comment", lit(HINT_PATTERN)))
    )
    return hints.select(
        *TABLE_KEY,
        "row_seq",
        "col_name",
        substring_index(ascii_lower("hint"), ".", 1).alias("target_table"),
        substring_index(ascii_lower("hint"), ".", -1).alias("target_column"),
    ).distinct()


def resolve_key_hints(crawl: DataFrame) -> DataFrame:
    """Return each hint with its ``status``: 'no_table', 'resolved', 'unreadable' or 'no_column'."""
    hints = extract_key_hints(crawl)
    targets = crawl.withColumns(
        {
            "target_table": ascii_lower("table_name"),
            "target_column": ascii_lower("col_name"),
        }
    )
    tables = (
        crawl.groupBy(*TABLE_KEY)
        .agg(bool_or(is_plain_describe() & col("error").isNull()).alias("readable"))
        .groupBy(*NAMESPACE_KEY, ascii_lower("table_name").alias("target_table"))
        .agg(bool_or("readable").alias("readable"))
    )
    columns = (
        targets.filter(is_plain_describe())
        .select(*_TARGET_TABLE_KEY, "target_column", lit(True).alias("found"))
        .distinct()
    )
    status = (
        when(col("readable").isNull(), "no_table")
        .when(col("found"), "resolved")
        .when(~col("readable"), "unreadable")
        .otherwise("no_column")
    )
    joined = null_safe_join(
        null_safe_join(hints, tables, _TARGET_TABLE_KEY),
        columns,
        (*_TARGET_TABLE_KEY, "target_column"),
    )
    return joined.select(*hints.columns, status.alias("status"))


def _build_table_links(crawl: DataFrame) -> DataFrame:
    """Pair each table with every ``target_table`` it references and the matching ``linked_table``, or null."""
    tables = crawl.select(
        *NAMESPACE_KEY, col("table_name").alias("linked_table")
    ).distinct()
    hints = extract_key_hints(crawl).select(*TABLE_KEY, "target_table").distinct()
    targets = tables.withColumn("target_table", ascii_lower("linked_table"))
    return checkpoint(hints.join(targets, list(_TARGET_TABLE_KEY), "left"))


def _namespace_id() -> Column:
    return to_json(array(*NAMESPACE_KEY))


def _node_id(table_name_col: str) -> Column:
    """Build a string node id for a table, prefixed so that tables in the same namespace sort together."""
    return concat(_namespace_id(), table_name_col)


def find_joinable_table_groups(crawl: DataFrame) -> DataFrame:
    """Assign each table to its connected component in the undirected graph of key hints."""
    links = _build_table_links(crawl).filter(col("table_name") != col("linked_table"))
    edges = links.select(
        _node_id("table_name").alias("node"),
        _node_id("linked_table").alias("neighbour"),
    )
    degrees = graph.symmetrize_edges(edges).distinct().groupBy("node").count()
    tables = (
        crawl.select(*TABLE_KEY)
        .distinct()
        .withColumn("node", _node_id("table_name"))
        .join(graph.connected_components(edges), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    groups = tables.groupBy("root").agg(
        F.min("table_name").alias("group_name"), count("*").alias("group_size")
    )
    return null_safe_join(
        tables.join(degrees, "node", "left"), groups, ["root"]
    ).select(
        *TABLE_KEY,
        "group_name",
        "group_size",
        coalesce("count", lit(0)).alias("n_neighbours"),
    )


def compute_missing_table_impact(crawl: DataFrame) -> DataFrame:
    """Return the tables that directly or transitively reference a missing table, with the shortest path length."""
    links = _build_table_links(crawl)
    broken_links = links.filter(col("linked_table").isNull()).select(
        _node_id("table_name").alias("node"),
        lit(1).alias("depth"),
        col("target_table").alias("origin"),
    )
    edges = links.filter(col("table_name") != col("linked_table")).select(
        _namespace_id().alias("scope"),
        _node_id("table_name").alias("source"),
        _node_id("linked_table").alias("target"),
    )
    tables = (
        links.select(*TABLE_KEY).distinct().withColumn("node", _node_id("table_name"))
    )
    return tables.join(
        graph.compute_shortest_paths(edges, broken_links), "node"
    ).select(*TABLE_KEY, "depth", col("origin").alias("missing_table"))
