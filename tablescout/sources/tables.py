"""Readers for input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tablescout import schemas

DECLARED_SCHEMAS = {
    "describe_rows": schemas.DESCRIBE_ROWS,
    "ingest_requests": schemas.INGEST_REQUESTS,
    "object_texts": schemas.OBJECT_TEXTS,
    "text_vectors": schemas.TEXT_VECTORS,
    "staged_vectors": schemas.STAGED_VECTORS,
    "ask_requests": schemas.ASK_REQUESTS,
    "saved_questions": schemas.SAVED_QUESTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))
