"""Schemas and keys shared by all jobs. Timestamps are timezone-naive and interpreted as UTC."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
VECTOR = ArrayType(FloatType())


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CRAWL_KEY = ("catalog", "crawl_date")
NAMESPACE_KEY = ("catalog", "namespace")
TABLE_KEY = ("catalog", "namespace", "table_name")
# A snapshot is the state of one table in one crawl.
SNAPSHOT_KEY = ("catalog", "crawl_date", "namespace", "table_name")
SNAPSHOT_KEY_TYPES = dict(zip(SNAPSHOT_KEY, (STRING, DATE, STRING, STRING)))
# An object is the table or column that an item describes.
OBJECT_KEY = ("obj_type", "catalog", "namespace", "table_name", "column_name")

REFERENCE_FIELDS = (*OBJECT_KEY, "data_type", "description")
ITEM_FIELDS = (*REFERENCE_FIELDS, "source_ref")
ITEM_TYPES = dict.fromkeys(ITEM_FIELDS, STRING)

DESCRIBE_ROWS = record(
    **SNAPSHOT_KEY_TYPES,
    command=STRING,
    row_seq=INT,
    col_name=STRING,
    data_type=STRING,
    comment=STRING,
    error=STRING,
    fetched_at=TIMESTAMP,
)
SKIPPED_TABLES = record(**SNAPSHOT_KEY_TYPES, cause=STRING)
INGEST_REQUESTS = record(payload_id=BIGINT, received_at=TIMESTAMP, body=STRING)
OBJECT_TEXTS = record(text_id=BIGINT, **ITEM_TYPES)
TEXT_VECTORS = record(text_id=BIGINT, model=STRING, dims=INT, embedding=VECTOR)
STAGED_VECTORS = record(
    result_id=BIGINT,
    text_id=BIGINT,
    model=STRING,
    dims=INT,
    embedding=VECTOR,
    embedded_at=TIMESTAMP,
)
ASK_REQUESTS = record(
    request_id=BIGINT, asked_at=TIMESTAMP, body=STRING, embedding=VECTOR
)
SAVED_QUESTIONS = record(
    question_id=BIGINT,
    question=STRING,
    top_k=INT,
    embedding=VECTOR,
    wanted_table=STRING,
)
