"""Cluster questions into topics to show what users search for in the catalog."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablescout.search.clustering import Centroids, Clustering, k_means
from tablescout.search.matrices import to_vectors
from tablescout.search.space import euclidean

_SAVED_SCHEMA = (
    "topic_id bigint, topic_size bigint, anchor array<double>, centre array<double>"
)


@dataclass(frozen=True, eq=False)
class Topics:
    """K-means topic model. Questions go to the nearest centroid (``anchor``); ``centre`` is the cluster mean."""

    clustering: Clustering

    @classmethod
    def fit(cls, questions: DataFrame, dims: int, n_topics: int = 20) -> "Topics":
        """Fit ``n_topics`` non-empty topics, or one per distinct embedding if there are fewer."""
        return cls(k_means(questions, "question_id", n_topics, euclidean(dims)))

    @classmethod
    def load(cls, spark: SparkSession, path: str, dims: int) -> "Topics":
        """Load a model saved as Parquet with one row per topic."""
        table = (
            spark.read.schema(_SAVED_SCHEMA).parquet(path).toArrow().sort_by("topic_id")
        )
        space = euclidean(dims)
        centroids, means = (
            Centroids(space, table["topic_id"].to_numpy(), space.matrix(table[name]))
            for name in ("anchor", "centre")
        )
        return cls(Clustering(centroids, table["topic_size"].to_numpy(), means))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so it can be reused to assign new questions."""
        columns = {
            "topic_id": self.clustering.centroids.list_ids,
            "topic_size": self.clustering.sizes,
            "anchor": to_vectors(self.clustering.centroids.vectors, float),
            "centre": to_vectors(self.clustering.means.vectors, float),
        }
        spark.createDataFrame(pa.table(columns), _SAVED_SCHEMA).write.parquet(path)

    def assign(self, questions: DataFrame) -> DataFrame:
        """Return each question's ``topic_id``, the topic's size at fit time, and ``distance`` to the cluster mean."""
        clustering = self.clustering
        space = self.clustering.centroids.space

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = space.matrix(batch["embedding"])
                hits = clustering.centroids.nearest(vectors)
                columns = {
                    "question_id": batch["question_id"].take(hits.question),
                    "topic_id": hits.id,
                    "topic_size": clustering.sizes[hits.id],
                    "distance": space.distance(
                        vectors[hits.question], clustering.means.vectors[hits.id]
                    ),
                }
                yield pa.record_batch(columns)

        assignments = questions.select("question_id", "embedding").mapInArrow(
            assign_batches,
            "question_id bigint, topic_id bigint, topic_size bigint, distance double",
        )
        return assignments.withColumn("topic_id", col("topic_id").cast("int"))
