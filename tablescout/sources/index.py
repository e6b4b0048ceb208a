"""The persisted vector index: centroids, plus uncompressed vectors partitioned by inverted list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import DoubleType

from tablescout.functions.vectors import is_nonzero
from tablescout.schemas import BIGINT, TIMESTAMP, VECTOR, record
from tablescout.search.clustering import CENTROID_SCHEMA, Centroids, assign_lists
from tablescout.search.knn import ivf_search
from tablescout.search.space import Space
from tablescout.sources.table_set import Table, TableSet

CENTROIDS = Table("centroids", CENTROID_SCHEMA)
# embedded_at and result_id identify the model result that an updated entry came from. A zero vector
# belongs to no list, but keeps an entry as a tombstone so that an older result cannot overwrite it.
ENTRIES = Table(
    "lists",
    record(
        text_id=BIGINT,
        embedding=VECTOR,
        distance=DoubleType(),
        embedded_at=TIMESTAMP,
        result_id=BIGINT,
        list_id=BIGINT,
    ),
    key=("text_id",),
    partition_by="list_id",
)


class VectorIndex:
    """An inverted file (IVF) index stored under ``path`` (Jégou, Douze and Schmid, 2011)."""

    def __init__(self, spark: SparkSession, path: str, space: Space):
        self.tables = TableSet(spark, path)
        self.space = space

    @property
    def exists(self) -> bool:
        """Whether the index has been built."""
        return self.tables.version > 0

    def centroids(self) -> Centroids:
        """Load the stored centroids."""
        return Centroids.collect(self.tables.read(CENTROIDS), self.space)

    def lists(self) -> DataFrame:
        """Return every indexed vector with its ``list_id`` and its ``distance`` to that list's centroid."""
        return self.tables.read(ENTRIES).filter(col("list_id").isNotNull())

    def replace(self, centroids: Centroids, vectors: DataFrame) -> None:
        """Overwrite the index, assigning each nonzero vector to its nearest centroid."""
        assigned_df = assign_lists(
            vectors.filter(is_nonzero()).select("text_id", "embedding"), centroids
        )
        null_version_columns = {
            "embedded_at": lit(None).cast(TIMESTAMP),
            "result_id": lit(None).cast(BIGINT),
        }
        with self.tables.transaction() as txn:
            txn.replace(CENTROIDS, centroids.to_frame(self.tables.spark))
            txn.replace(ENTRIES, assigned_df.withColumns(null_version_columns))

    def search(self, queries: DataFrame, num_probes: int = 1) -> DataFrame:
        """Return hits for each nonzero query vector, scanning only its ``num_probes`` nearest lists."""
        return ivf_search(
            queries.filter(is_nonzero()), self.centroids(), self.lists(), num_probes
        )

    def describe(self) -> DataFrame:
        """Return each list's centroid, vector count and mean distance to the centroid."""
        aggregations = count("*").alias("n_vectors"), avg("distance").alias(
            "mean_distance"
        )
        list_stats_df = self.lists().groupBy("list_id").agg(*aggregations)
        return (
            self.tables.read(CENTROIDS)
            .join(list_stats_df, "list_id", "left")
            .fillna({"n_vectors": 0})
        )
