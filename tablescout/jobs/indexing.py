"""Jobs that build, retrain and update the vector index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tablescout.functions.vectors import is_nonzero
from tablescout.jobs.maintenance import REJECTED_RESULTS, get_latest_results
from tablescout.operators.constraints import is_accepted, validate_results
from tablescout.operators.joins import prefilter_by_keys, union_all
from tablescout.search.clustering import (
    Centroids,
    assign_lists,
    k_means,
    refine_centroids,
)
from tablescout.search.space import Space
from tablescout.session import checkpoint
from tablescout.sources.index import ENTRIES, VectorIndex

DEFAULT_LISTS = 100


def build_ivf_index(
    vectors: DataFrame,
    index: VectorIndex,
    lists: int = DEFAULT_LISTS,
    centroids: Centroids | None = None,
) -> None:
    """Build the IVF index from ``centroids``, or train ``lists`` centroids with k-means. No-op if it exists."""
    if index.exists:
        return
    if centroids is None:
        centroids = k_means(
            vectors.filter(is_nonzero()),
            "text_id",
            lists,
            index.space.unrounded(),
            passes=3,
        ).means
    index.replace(centroids, vectors)


def retrain_index(
    vectors: DataFrame,
    index: VectorIndex,
    start: Centroids | None = None,
    passes: int = 10,
) -> None:
    """Refine the centroids, initialized from ``start`` or the current index, and reassign all vectors."""
    start = index.centroids() if start is None else start
    index.replace(
        refine_centroids(vectors.filter(is_nonzero()), start, passes), vectors
    )


def first_vectors_as_centroids(
    vectors: DataFrame, space: Space, lists: int = DEFAULT_LISTS
) -> Centroids:
    """Use the first distinct vectors by id as untrained centroids, with each one's lowest id as its ``list_id``."""

    def collect_first_distinct(df: DataFrame) -> Centroids:
        distinct = df.groupBy(col("embedding").alias("centroid")).agg(
            F.min("text_id").alias("list_id")
        )
        return Centroids.collect(distinct.orderBy("list_id").limit(lists), space)

    # The lowest ids almost always contain enough distinct vectors, which avoids aggregating the full table.
    vectors = vectors.filter(is_nonzero()).select("text_id", "embedding")
    centroids = collect_first_distinct(vectors.orderBy("text_id").limit(10 * lists))
    return centroids if len(centroids) == lists else collect_first_distinct(vectors)


def update_index(
    results: DataFrame, texts: DataFrame, index: VectorIndex, centroids: Centroids
) -> None:
    """Assign new model results to the index's ``centroids`` and upsert them by ``text_id``.

    Results older than a text's current entry are ignored, so they can arrive out of order.
    """
    validated = checkpoint(validate_results(results, texts, index.space.dims))
    version = struct("embedded_at", "result_id")
    applied = prefilter_by_keys(
        index.tables.read(ENTRIES).filter(col("result_id").isNotNull()),
        validated,
        ["text_id"],
    )
    updates = (
        get_latest_results(validated)
        .join(applied.select("text_id", version.alias("applied")), "text_id", "left")
        .filter(col("applied").isNull() | (version > col("applied")))
        .select("text_id", "embedding", "embedded_at", "result_id")
    )
    assigned = assign_lists(updates.filter(is_nonzero()), centroids)
    with index.tables.transaction() as txn:
        txn.upsert(
            ENTRIES,
            union_all(assigned, updates.filter(~is_nonzero()), fill_missing=True),
        )
        txn.upsert(REJECTED_RESULTS, validated.filter(~is_accepted()))
