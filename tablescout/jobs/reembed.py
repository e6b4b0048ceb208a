"""Jobs that re-embed an entire store, for example after a model change."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablescout.models.embedding import Embedder, embed_texts
from tablescout.models.hosted import HostedEmbedder
from tablescout.operators.constraints import validate_vectors
from tablescout.schemas import BIGINT, STRING, record
from tablescout.session import split_into_chunks
from tablescout.sources.store import VECTORS, ConstraintError, SearchStore
from tablescout.sources.table_set import Table, TableSet

log = logging.getLogger(__name__)

TEXTS_PER_STEP = 50_000_000
# Use smaller chunks for hosted models so that an interrupted chunk is cheap to redo.
HOSTED_TEXTS_PER_STEP = 1_000_000
# Vector read and write time scales with the element count, regardless of compression ratio.
ELEMENTS_PER_FILE = 1 << 24

# One row per failed attempt to embed a text.
FAILED_TEXTS = Table("failed_texts", record(text_id=BIGINT, error=STRING))


def embed_descriptions(
    texts: DataFrame,
    embedder: Embedder,
    output: TableSet,
    texts_per_step: int | None = None,
) -> None:
    """Write one vector to ``output`` for every text that has a description.

    Each chunk is committed separately, so an interruption loses at most one. A rerun embeds only the
    texts that have no vector yet, including those that failed previously.
    """
    if output.properties.get("model", embedder.model) != embedder.model:
        raise ConstraintError(
            f"{output.path} holds vectors of {output.properties['model']}, not {embedder.model}"
        )
    pending = (
        texts.select("text_id", "description")
        .dropna()
        .join(output.read(VECTORS), "text_id", "left_anti")
    )
    is_hosted = isinstance(embedder, HostedEmbedder)
    default_chunk_size = HOSTED_TEXTS_PER_STEP if is_hosted else TEXTS_PER_STEP
    chunks = split_into_chunks(
        pending, "description", texts_per_step or default_chunk_size
    )
    for chunk_no, chunk in enumerate(chunks, start=1):
        embedded = embed_texts(chunk, "description", embedder)
        n_tasks = math.ceil(chunk.count() * embedder.dims / ELEMENTS_PER_FILE)
        with output.transaction() as txn:
            txn.properties["model"] = embedder.model
            txn.append(VECTORS, embedded.filter(col("error").isNull()), n_tasks)
            txn.append(FAILED_TEXTS, embedded.filter(col("error").isNotNull()))
            validated = validate_vectors(txn.written(VECTORS), embedder.dims)
            # Hosted embedders already validate each distinct vector on receipt and report invalid ones as errors.
            if not is_hosted and (
                reject_reason := validated.agg(F.min("reject_reason")).first()[0]
            ):
                raise ConstraintError(
                    f"{embedder.model} gave an unusable vector: {reject_reason}"
                )
        log.info("Embedded step %d of %d", chunk_no, len(chunks))


def get_unembedded_texts(output: TableSet) -> DataFrame:
    """Return (text_id, error) for texts that failed to embed and still have no vector in ``output``."""
    failed = (
        output.read(FAILED_TEXTS).groupBy("text_id").agg(F.min("error").alias("error"))
    )
    return failed.join(output.read(VECTORS), "text_id", "left_anti")


def migrate_store(
    source: SearchStore, embedder: Embedder, output_dir: str
) -> SearchStore:
    """Migrate the texts in ``source`` to ``output_dir/store``, preserving ids and re-embedding with another model.

    Vectors are written once, in chunks, to ``output_dir/vectors``. The store reads them in place, so that directory
    must be retained until the store is compacted. A rerun retries the texts that previously failed to embed.
    """
    spark = source.tables.spark
    texts = source.contents().texts
    vector_tables = TableSet(spark, f"{output_dir}/vectors")
    target = SearchStore(spark, f"{output_dir}/store", embedder.dims)
    embed_descriptions(
        target.contents().texts if target.exists else texts, embedder, vector_tables
    )
    if target.exists:
        target.upsert(
            vector_tables.read(VECTORS).join(
                target.contents().vectors, "text_id", "left_anti"
            )
        )
    else:
        target.create_around(texts, vector_tables, source.last_id)
    return target
