"""Bulk load the store into a relational database that serves online queries.

Executors write both tables to staging tables in parallel. The database then copies id ranges into the serving
tables concurrently, with one transaction for each range's texts and vectors. Each range is fully replaced and
rows staged twice by a retried task are deduplicated, so the load is idempotent and can be rerun at any point.
"""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, java_method, lit, to_json, xxhash64

from tablescout.operators.numbering import assign_ids
from tablescout.schemas import ITEM_FIELDS, OBJECT_TEXTS, TEXT_VECTORS
from tablescout.session import run_concurrently, new_work_dir
from tablescout.sources.store import Contents

log = logging.getLogger(__name__)

TEXTS_TABLE = "object_texts"
VECTORS_TABLE = "embeddings"
TEXTS_PER_TRANSACTION = 200_000
MAX_INDEXED_DIMS = 2_000

_CONFIG_PREFIX = "spark.tablescout.database"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL and capabilities.

    Defines the column types for long text and for vectors formatted as ``[1.0,2.0]``, the statements that advance
    the id sequence past ``{last_id}`` and create the cosine index, and whether a table supports concurrent writers.
    """

    text_type: str
    vector_type: str
    skip_ids: str
    cosine_index: str | None = None
    parallel_writes: bool = True


# PostgreSQL requires the pgvector extension. Derby ships with Spark and is used for dry runs.
DIALECTS = {
    "postgresql": Dialect(
        "TEXT",
        "VECTOR({dims})",
        f"DO $$ DECLARE ids text := pg_get_serial_sequence('{TEXTS_TABLE}', 'text_id'); "
        "BEGIN PERFORM setval(ids, GREATEST(nextval(ids), {last_id})); END $$",
        f"CREATE INDEX IF NOT EXISTS {VECTORS_TABLE}_by_cosine ON {VECTORS_TABLE} "
        "USING ivfflat (embedding vector_cosine_ops) WITH (lists = 100)",
    ),
    "derby": Dialect(
        "CLOB",
        "CLOB",
        f"ALTER TABLE {TEXTS_TABLE} ALTER text_id RESTART WITH {{next_id}}",
        parallel_writes=False,
    ),
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(
        cls, spark: SparkSession, allow_embedded: bool = False
    ) -> "Database":
        """The database in ``spark.tablescout.database.url``, ``.user`` and ``.password``.

        With ``allow_embedded``, a local session without a URL gets an embedded one.
        """
        settings = {
            key: spark.conf.get(f"{_CONFIG_PREFIX}.{key}", None)
            for key in ("url", "user", "password")
        }
        if url := settings.pop("url"):
            return cls(
                spark,
                url,
                {key: value for key, value in settings.items() if value is not None},
            )
        if not allow_embedded or spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CONFIG_PREFIX}.url to a database that all executors can reach"
            )
        log.warning("%s.url is not set; using an embedded database", _CONFIG_PREFIX)
        return cls.embedded(spark, urlparse(new_work_dir(spark, "database")).path)

    @classmethod
    def embedded(cls, spark: SparkSession, directory: str) -> "Database":
        """Return an embedded Derby database in a local directory, for dry runs. Only the driver JVM can open it."""
        os.makedirs(directory, exist_ok=True)
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{directory}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{directory}/data;create=true")

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        name = self.url.removeprefix("jdbc:").partition(":")[0]
        if name not in DIALECTS:
            raise ValueError(
                f"Unsupported database {name!r}; choose from {', '.join(DIALECTS)}"
            )
        return DIALECTS[name]

    def execute(self, statements: Sequence[str]) -> None:
        """Run statements in one transaction."""
        with self._connection() as connection:
            jdbc_statement = connection.createStatement()
            for statement in statements:
                jdbc_statement.executeUpdate(statement)
            connection.commit()

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the connection's schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def append(self, table: str, df: DataFrame, max_connections: int) -> None:
        """Append a DataFrame to a table over JDBC from the executors."""
        df.write.option("numPartitions", max_connections).jdbc(
            self.url, table, "append", dict(self.properties)
        )

    def read(self, table: str) -> DataFrame:
        """Read a serving table in parallel, partitioned by ``text_id`` range."""
        reader = self.spark.read
        properties = dict(self.properties)
        bounds_query = f"(SELECT MIN(text_id) AS lowest, MAX(text_id) AS highest FROM {table}) AS bounds"
        min_id, max_id = reader.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        num_partitions = self.spark.sparkContext.defaultParallelism
        df = reader.jdbc(
            self.url,
            table,
            "text_id",
            min_id or 0,
            max_id or 0,
            num_partitions,
            properties=properties,
        )
        return df.toDF(*map(str.lower, df.columns))

    @contextmanager
    def _connection(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def load_store(
    store: Contents,
    database: Database,
    max_connections: int = 8,
    texts_per_transaction: int = TEXTS_PER_TRANSACTION,
) -> None:
    """Sync the serving tables with the store's texts and vectors, creating the tables if needed.

    Rows missing from the store are deleted, and the id sequence is advanced past the loaded ids. Vectors with
    up to ``MAX_INDEXED_DIMS`` dimensions get a cosine index if the dialect supports one.
    """
    dialect = database.dialect
    text_type = dialect.text_type
    vector_type = dialect.vector_type.format(dims=store.dims)
    if not database.has_table(TEXTS_TABLE):
        database.execute(_build_serving_tables_ddl(text_type, vector_type))
    last_id = max(store.texts.agg(F.max("text_id")).first()[0] or 0, 0)
    database.execute([dialect.skip_ids.format(last_id=last_id, next_id=last_id + 1)])

    suffix = uuid.uuid4().hex[:12]
    texts_staging_table = f"staged_texts_{suffix}"
    vectors_staging_table = f"staged_vectors_{suffix}"
    # Deduplication tiebreaker that avoids contention on a shared counter. rand() and uuid() would repeat on task retry.
    row_no = xxhash64(java_method(lit("java.util.UUID"), lit("randomUUID"))).alias(
        "row_no"
    )
    json_vectors_df = store.vectors.withColumn("embedding", to_json("embedding"))
    staging_dfs = {
        texts_staging_table: store.texts.select(row_no, *OBJECT_TEXTS.names),
        vectors_staging_table: json_vectors_df.select(row_no, *TEXT_VECTORS.names),
    }

    def replace_range(predicate: str) -> None:
        database.execute(
            [
                f"DELETE FROM {TEXTS_TABLE} WHERE {predicate}",
                _build_insert_sql(
                    TEXTS_TABLE, texts_staging_table, predicate, OBJECT_TEXTS.names, {}
                ),
                _build_insert_sql(
                    VECTORS_TABLE,
                    vectors_staging_table,
                    predicate,
                    TEXT_VECTORS.names,
                    {"embedding": vector_type},
                ),
            ]
        )

    database.execute(
        [
            _build_staging_table_ddl(name, df, text_type)
            for name, df in staging_dfs.items()
        ]
    )
    try:
        for name, df in staging_dfs.items():
            database.append(name, df, max_connections)
            database.execute([f"CREATE INDEX {name}_by_id ON {name} (text_id, row_no)"])
        tasks = (
            partial(replace_range, predicate)
            for predicate in _build_id_range_predicates(
                store.texts, texts_per_transaction
            )
        )
        run_concurrently(
            database.spark, tasks, max_connections if dialect.parallel_writes else 1
        )
    finally:
        database.execute([f"DROP TABLE {name}" for name in staging_dfs])
    if dialect.cosine_index and store.dims <= MAX_INDEXED_DIMS:
        database.execute([dialect.cosine_index])


def _build_id_range_predicates(texts: DataFrame, batch_size: int) -> list[str]:
    """Return SQL predicates that partition the full BIGINT id space into ranges of up to ``batch_size`` stored ids."""
    numbered_df = assign_ids(
        texts.select("text_id").distinct(), ["text_id"], name="place"
    )
    upper_bounds = sorted(
        row.text_id
        for row in numbered_df.filter(col("place") % batch_size == 0).collect()
    )
    return [
        f"text_id BETWEEN {low + 1} AND {high}"
        for low, high in pairwise([-(2**63) - 1, *upper_bounds, 2**63 - 1])
    ]


def _build_serving_tables_ddl(text_type: str, vector_type: str) -> list[str]:
    column_defs = ", ".join(
        f"{name} {text_type}{' NOT NULL' if name == 'obj_type' else ''}"
        for name in ITEM_FIELDS
    )
    return [
        f"CREATE TABLE {TEXTS_TABLE} (text_id BIGINT NOT NULL GENERATED BY DEFAULT AS IDENTITY, {column_defs}, "
        "PRIMARY KEY (text_id))",
        f"CREATE TABLE {VECTORS_TABLE} (text_id BIGINT NOT NULL, model {text_type} NOT NULL, dims INTEGER NOT NULL, "
        f"embedding {vector_type} NOT NULL, PRIMARY KEY (text_id), "
        f"FOREIGN KEY (text_id) REFERENCES {TEXTS_TABLE} ON DELETE CASCADE)",
    ]


def _build_staging_table_ddl(name: str, df: DataFrame, text_type: str) -> str:
    column_defs = ", ".join(
        f"{column} {text_type if dtype == 'string' else dtype}"
        for column, dtype in df.dtypes
    )
    return f"CREATE TABLE {name} ({column_defs})"


def _build_insert_sql(
    table: str,
    staging_table: str,
    predicate: str,
    columns: Sequence[str],
    casts: Mapping[str, str],
) -> str:
    select_list = ", ".join(
        f"CAST({name} AS {casts[name]})" if name in casts else name for name in columns
    )
    duplicate_subquery = f"SELECT 1 FROM {staging_table} e WHERE e.text_id = s.text_id AND e.row_no < s.row_no"
    return (
        f"INSERT INTO {table} ({', '.join(columns)}) "
        f"SELECT {select_list} FROM {staging_table} s WHERE {predicate} AND NOT EXISTS ({duplicate_subquery})"
    )
