"""Input readers and store factories shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tablescout.operators.crawls import get_latest_crawl
from tablescout.operators.questions import with_default_top_k
from tablescout.session import new_work_dir
from tablescout.sources.store import Contents, SearchStore
from tablescout.sources.table_set import TableSet
from tablescout.sources.tables import read_table, table_path

# Embedding dimension of the input tables, and the model that embedded the logged questions.
DIMS = 64
CURRENT_MODEL = "emb-v2"


def read_latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the DESCRIBE rows of each catalog's latest crawl."""
    return get_latest_crawl(read_table(spark, data_dir, "describe_rows"))


def read_saved_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved questions, filling null ``top_k`` values with the default."""
    return with_default_top_k(read_table(spark, data_dir, "saved_questions"))


def read_store_contents(spark: SparkSession, data_dir: str) -> Contents:
    """Return the stored texts and vectors for read-only use."""
    return Contents(
        read_table(spark, data_dir, "object_texts"),
        read_table(spark, data_dir, "text_vectors"),
        DIMS,
    )


def create_empty_store(spark: SparkSession) -> SearchStore:
    """Create an empty store in a new work directory."""
    return SearchStore(spark, new_work_dir(spark, "store"), DIMS)


def create_seeded_store(spark: SparkSession, data_dir: str) -> SearchStore:
    """Create a store seeded with the stored texts and vectors. Changes are written to a new work directory."""
    store = create_empty_store(spark)
    store.adopt(
        table_path(data_dir, "object_texts"), table_path(data_dir, "text_vectors")
    )
    return store


def create_output_tables(spark: SparkSession, name: str) -> TableSet:
    """Create a set of output tables in a new work directory."""
    return TableSet(spark, new_work_dir(spark, name))
