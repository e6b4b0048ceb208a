"""Publish documented tables to a live catalog and crawl its table metadata.

Catalog commands cannot run inside tasks. They are issued from a small thread pool, one page of
tables at a time, and each page is written out before the next is fetched.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial
from itertools import batched, chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, concat, count, inline, lit, struct
from pyspark.sql.types import StructType, TimestampNTZType

from tablescout.operators.crawls import DESCRIBE, DESCRIBE_EXTENDED
from tablescout.operators.joins import union_all
from tablescout.schemas import DESCRIBE_ROWS, INT, STRING, record
from tablescout.session import create_local_dataframe, run_concurrently, new_work_dir
from tablescout.sources import files

log = logging.getLogger(__name__)

LISTING_SCHEMA = record(
    catalog=STRING,
    namespace=STRING,
    table_name=STRING,
    identifier=STRING,
    table_seq=INT,
)
TABLES_PER_PAGE = 2000
NAMES_PER_PAGE = 100_000
NAMESPACES_AT_ONCE = 8

_STATEMENTS = {DESCRIBE: "DESCRIBE TABLE", DESCRIBE_EXTENDED: "DESCRIBE TABLE EXTENDED"}


@dataclass(frozen=True)
class DocumentedTable:
    """A table to publish, with the table and column comments that make it searchable."""

    name: str
    rows: DataFrame
    comment: str | None = None
    column_comments: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)


def quote_identifier(*parts: str) -> str:
    """Build a multipart SQL identifier, backtick-quoting and escaping each part."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _sql_string_literal(text: str) -> str:
    """Return a SQL string literal. ``$`` is octal-escaped because Spark would substitute ``${name}``."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\044") + "'"
    )


def _build_create_table_sql(
    name: str, table: DocumentedTable, table_format: str, location: str
) -> str:
    def with_comment(clause: str, comment: str | None) -> str:
        return f"{clause} COMMENT {_sql_string_literal(comment)}" if comment else clause

    column_defs = (
        with_comment(
            StructType().add(column.name, column.dataType).toDDL(),
            table.column_comments.get(column.name),
        )
        for column in table.rows.schema
    )
    statement = f"CREATE TABLE {name} ({', '.join(column_defs)}) USING {table_format} LOCATION {_sql_string_literal(location)}"
    if table.properties:
        pairs = (
            f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
            for key, value in table.properties.items()
        )
        statement += f" TBLPROPERTIES ({', '.join(pairs)})"
    return with_comment(statement, table.comment)


def convert_ntz_to_timestamp(df: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns to ``timestamp``, treating them as UTC regardless of the session time zone."""

    def to_utc_timestamp(name: str) -> Column:
        return concat(col(quote_identifier(name)).cast("string"), lit(" UTC")).cast(
            "timestamp"
        )

    ntz_columns = (
        column.name
        for column in df.schema
        if isinstance(column.dataType, TimestampNTZType)
    )
    return df.withColumns({name: to_utc_timestamp(name) for name in ntz_columns})


def publish_tables(
    spark: SparkSession,
    catalog: str,
    namespace: str,
    location: str,
    tables: Sequence[DocumentedTable],
    table_format: str = "parquet",
) -> DataFrame:
    """Drop, recreate and populate the tables, then return a listing of the namespace.

    Each table version gets a new directory under ``location``, so it cannot pick up stale files from an earlier one.
    """

    def publish_table(table: DocumentedTable) -> None:
        name = quote_identifier(catalog, namespace, table.name)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            _build_create_table_sql(
                name, table, table_format, f"{location}/{table.name}-{uuid.uuid4().hex}"
            )
        )
        table.rows.write.insertInto(name)

    location = files.qualify_path(spark, location)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(catalog, namespace)} LOCATION {_sql_string_literal(location)}"
    )
    run_concurrently(spark, (partial(publish_table, table) for table in tables))
    return scan_tables(spark, catalog, [quote_identifier(namespace)])


def profile_tables(
    spark: SparkSession, catalog: str, namespace: str, names: Sequence[str]
) -> DataFrame:
    """Return one row per column of the named tables, with its catalog metadata, row count and non-null count."""

    def profile_table(table_name: str) -> DataFrame:
        name = quote_identifier(catalog, namespace, table_name)
        df = spark.table(name)
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        table_comment = spark.catalog.getTable(name).description
        column_profiles = (
            struct(
                lit(table_name).alias("table_name"),
                lit(column.name).alias("column_name"),
                lit(position).alias("position"),
                lit(column.dataType.simpleString()).alias("data_type"),
                lit(column.metadata.get("comment"))
                .cast("string")
                .alias("column_comment"),
                lit(table_comment).cast("string").alias("table_comment"),
                lit(properties.get("format-version"))
                .cast("string")
                .alias("format_version"),
                count("*").alias("n_rows"),
                count(quote_identifier(column.name)).alias("n_filled"),
            )
            for position, column in enumerate(df.schema, start=1)
        )
        return df.agg(array(*column_profiles).alias("columns")).select(
            inline("columns")
        )

    return union_all(
        *run_concurrently(spark, (partial(profile_table, name) for name in names))
    )


def scan_tables(
    spark: SparkSession, catalog: str, namespaces: Sequence[str] | None = None
) -> DataFrame:
    """List the tables in ``namespaces`` (default: all top-level namespaces), numbered in name order.

    Use dotted names for nested namespaces. Temporary views belong to no catalog and are excluded.
    Namespaces are listed in small concurrent batches, and a multi-page listing is spilled to the shared work directory.
    """

    def list_tables(namespace_parts: Sequence[str]) -> list[tuple[str, str, str]]:
        table_rows = spark.sql(
            f"SHOW TABLES IN {quote_identifier(catalog, *namespace_parts)}"
        ).collect()
        names = sorted(table.tableName for table in table_rows if not table.isTemporary)
        return [
            (
                ".".join(namespace_parts),
                name,
                quote_identifier(catalog, *namespace_parts, name),
            )
            for name in names
        ]

    def iter_sorted_tables() -> Iterator[tuple[str, str, str]]:
        sorted_namespaces = sorted(
            {tuple(_split_identifier(namespace)) for namespace in namespaces},
            key=".".join,
        )
        for batch in batched(sorted_namespaces, NAMESPACES_AT_ONCE):
            yield from chain.from_iterable(
                run_concurrently(
                    spark, (partial(list_tables, parts) for parts in batch)
                )
            )

    if namespaces is None:
        namespaces = [
            row.namespace
            for row in spark.sql(
                f"SHOW NAMESPACES IN {quote_identifier(catalog)}"
            ).collect()
        ]
    log.info("Listing the tables in %d namespaces of %s", len(namespaces), catalog)
    pages = batched(
        (
            (catalog, *table, seq)
            for seq, table in enumerate(iter_sorted_tables(), start=1)
        ),
        NAMES_PER_PAGE,
    )
    first_page = next(pages, ())
    if len(first_page) < NAMES_PER_PAGE:
        return create_local_dataframe(spark, first_page, LISTING_SCHEMA)
    listing_dir = new_work_dir(spark, "listing")
    for page in chain([first_page], pages):
        create_local_dataframe(spark, page, LISTING_SCHEMA).write.mode(
            "append"
        ).parquet(listing_dir)
    return spark.read.schema(LISTING_SCHEMA).parquet(listing_dir)


def _split_identifier(name: str) -> list[str]:
    return [
        unquoted or quoted.replace("``", "`")
        for quoted, unquoted in re.findall(r"`((?:[^`]|``)*)`|([^.]+)", name)
    ]


def snapshot_tables(
    tables: DataFrame,
    path: str,
    label: str | None = None,
    crawl_date: date | None = None,
    commands: Sequence[str] = (DESCRIBE, DESCRIBE_EXTENDED),
) -> DataFrame:
    """Describe the listed tables, write the raw output to the new directory ``path`` and return it.

    A failed command produces one row with ``error`` set and does not abort the crawl. ``label``
    overrides the recorded catalog name, which defaults to the catalog's name in the session.
    """
    spark = tables.sparkSession
    crawl_date = crawl_date or datetime.now(UTC).date()

    def describe_table(table: Row, command: str) -> list[tuple]:
        try:
            output = [
                (*row, None)
                for row in spark.sql(
                    f"{_STATEMENTS[command]} {table.identifier}"
                ).collect()
            ]
        except (PySparkException, Py4JJavaError) as exc:
            error_message = str(getattr(exc, "java_exception", exc)).partition("\n")[0]
            log.warning("Cannot %s %s: %s", command, table.identifier, error_message)
            output = [(None, None, None, error_message)]
        snapshot_key = (
            label or table.catalog,
            crawl_date,
            table.namespace,
            table.table_name,
        )
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        return [
            (*snapshot_key, command, seq, *values, fetched_at)
            for seq, values in enumerate(output, start=1)
        ]

    with files.publishing(spark, path) as staging_path:
        files.make_folder(spark, staging_path)
        for page in batched(
            tables.toLocalIterator(prefetchPartitions=True), TABLES_PER_PAGE
        ):
            outputs = run_concurrently(
                spark,
                (
                    partial(describe_table, table, command)
                    for table in page
                    for command in commands
                ),
            )
            create_local_dataframe(
                spark, chain.from_iterable(outputs), DESCRIBE_ROWS
            ).write.mode("append").parquet(staging_path)
    return spark.read.schema(DESCRIBE_ROWS).parquet(path)


def scan_columns(tables: DataFrame) -> DataFrame:
    """Return the ``DESCRIBE TABLE`` output for each listed table: column names, types and comments."""
    return snapshot_tables(
        tables, new_work_dir(tables.sparkSession, "columns"), commands=[DESCRIBE]
    )


def scan_table_details(tables: DataFrame) -> DataFrame:
    """Return the ``DESCRIBE TABLE EXTENDED`` output for each listed table, which includes the table comment."""
    return snapshot_tables(
        tables,
        new_work_dir(tables.sparkSession, "details"),
        commands=[DESCRIBE_EXTENDED],
    )
