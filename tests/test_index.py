"""Tests for clustering, the IVF index, vector quantization and dimensionality reduction."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tablescout.jobs import indexing
from tablescout.models.projection import Projection
from tablescout.plans import index as index_plans
from tablescout.schemas import STAGED_VECTORS
from tablescout.search import clustering, compression, matrices
from tablescout.search.clustering import Centroids, k_means, refine_centroids
from tablescout.search.space import cosine, euclidean
from tablescout.session import create_local_dataframe
from tablescout.sources.index import VectorIndex
from tests.support import (
    NOON,
    compute_pairwise_distances,
    make_clustered_vectors,
    get_executed_plan,
    make_questions_df,
    read_pandas,
    collect_sorted_rows,
    make_vectors_df,
)


def filter_nonzero_vectors(pdf):
    pdf = pdf.dropna(subset="embedding")
    return pdf[[vector.any() for vector in pdf.embedding]]


def check_hits_and_compute_recall(hits_pdf, question_ids, vectors_pdf, distances):
    """Validate each hit's distance and rank, and return recall@12, counting ties with a true top-12 hit as correct."""
    hits_pdf = hits_pdf.set_axis(
        ["question_id", *hits_pdf.columns[1:]], axis=1
    ).sort_values(["question_id", "distance", "text_id"])
    row_indices = hits_pdf.question_id.map(
        {question_id: i for i, question_id in enumerate(question_ids)}
    )
    column_indices = hits_pdf.text_id.map(
        {text_id: i for i, text_id in enumerate(vectors_pdf.text_id)}
    )
    assert not hits_pdf.duplicated(["question_id", "text_id"]).any()
    assert (hits_pdf["rank"] == hits_pdf.groupby("question_id").cumcount() + 1).all()
    np.testing.assert_allclose(
        hits_pdf.distance, distances[row_indices, column_indices], atol=1e-9
    )
    return (
        hits_pdf.distance <= np.sort(distances, axis=1)[row_indices, 11] + 1e-9
    ).sum() / (12 * len(question_ids))


def test_ivf_centroids_fit_training_vectors(spark, data_dir):
    lists_pdf = index_plans.ivf_build(spark, data_dir).toPandas().sort_values("list_id")
    vectors = matrices.normalize_rows(
        np.stack(
            filter_nonzero_vectors(read_pandas(data_dir, "text_vectors")).embedding
        )
    )
    centroids = np.stack(lists_pdf.centroid)
    distances = compute_pairwise_distances(centroids, vectors, "cosine")
    assert lists_pdf.list_id.tolist() == list(range(100))
    np.testing.assert_allclose(np.linalg.norm(centroids, axis=1), 1)
    assert (
        lists_pdf.n_vectors.tolist()
        == np.bincount(distances.argmin(axis=0), minlength=100).tolist()
    )
    assert (lists_pdf.n_vectors * lists_pdf.mean_distance).sum() == pytest.approx(
        distances.min(axis=0).sum()
    )
    assert (
        distances.min(axis=0).mean()
        < 0.35
        * compute_pairwise_distances([vectors.mean(axis=0)], vectors, "cosine").mean()
    )


def test_ivf_search_has_high_recall_with_twenty_probes(spark, data_dir):
    requests_pdf = filter_nonzero_vectors(
        read_pandas(data_dir, "ask_requests")
    ).drop_duplicates("request_id")
    vectors_pdf = filter_nonzero_vectors(read_pandas(data_dir, "text_vectors"))
    distances = compute_pairwise_distances(
        np.stack(requests_pdf.embedding), np.stack(vectors_pdf.embedding), "cosine", 6
    )
    hits_pdf = index_plans.ivf_search(spark, data_dir).toPandas()
    assert (
        check_hits_and_compute_recall(
            hits_pdf, requests_pdf.request_id, vectors_pdf, distances
        )
        > 0.9
    )


def test_compressed_vector_search_has_high_recall(spark, data_dir):
    questions_pdf = read_pandas(data_dir, "saved_questions")
    vectors_pdf = read_pandas(data_dir, "text_vectors")
    distances = compute_pairwise_distances(
        np.stack(questions_pdf.embedding), np.stack(vectors_pdf.embedding)
    )
    hits_pdf = index_plans.compressed_vector_search(spark, data_dir).toPandas()
    assert len(hits_pdf) == 12 * len(questions_pdf)
    assert (
        check_hits_and_compute_recall(
            hits_pdf, questions_pdf.question_id, vectors_pdf, distances
        )
        > 0.99
    )


@pytest.mark.parametrize("dims", [8, 21, 64, 3072])
def test_quantization_uses_at_most_one_byte_per_element_at_any_scale(dims):
    scales = np.array([0, 1e-30, 1, 1e30])[:, None]
    vectors = (np.random.default_rng(0).normal(size=(4, dims)) * scales).astype(
        np.float32
    )
    codes = compression.encode(vectors)
    assert codes.shape[1] <= dims
    tolerance = np.abs(vectors).max(axis=1, keepdims=True) / (125 if dims >= 32 else 13)
    assert (np.abs(compression.decode(codes, dims) - vectors) <= tolerance).all()


def test_dimensionality_reduction_maximizes_explained_variance(spark, data_dir):
    reduced = np.stack(
        index_plans.reduce_vector_dims(spark, data_dir).toPandas().reduced
    ).astype(float)
    vectors = np.stack(read_pandas(data_dir, "text_vectors").embedding).astype(float)
    assert reduced.shape == (len(vectors), 32)
    np.testing.assert_allclose(reduced.mean(axis=0), 0, atol=1e-6)
    max_sum_of_squares = (
        np.linalg.svd(vectors - vectors.mean(axis=0), compute_uv=False)[:32] ** 2
    ).sum()
    assert (reduced**2).sum() == pytest.approx(max_sum_of_squares, rel=1e-5)


def test_projection_gives_same_output_after_save_and_load(spark, tmp_path):
    vectors_df = make_vectors_df(spark, make_clustered_vectors(50))
    fitted = Projection.fit(vectors_df, 8, 3)
    fitted.save(spark, str(tmp_path / "model"))
    loaded = Projection.load(spark, str(tmp_path / "model"))
    assert (
        vectors_df.select(loaded.apply()).collect()
        == vectors_df.select(fitted.apply()).collect()
    )


def test_many_partial_sums_are_combined_by_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(matrices, "_GATHER_BYTES", 48)
    numbers_df = spark.range(100, numPartitions=11)
    total = matrices.reduce_batches(
        numbers_df, lambda batch: np.array([batch["id"].sum().as_py()]), (1,)
    )
    assert total.tolist() == [4950]


def test_k_means_finds_rare_directions_when_most_rows_are_duplicates(spark):
    vectors_df = make_vectors_df(spark, [[1, 0]] * 3000 + [[2, -0.0], [0, 1], [-1, -1]])
    assert sorted(
        k_means(vectors_df, "text_id", 5, cosine(2, decimals=None)).sizes
    ) == [1, 1, 3001]


def test_clusters_do_not_depend_on_partitioning(spark):
    vectors_df = make_vectors_df(spark, make_clustered_vectors(900))
    single_partition_means, multi_partition_means = (
        k_means(vectors_df.repartition(n), "text_id", 6, euclidean(8)).means.vectors
        for n in (1, 7)
    )
    np.testing.assert_allclose(single_partition_means, multi_partition_means)


def test_centroid_is_unchanged_when_cluster_is_empty_or_has_zero_mean(spark):
    initial_centroids = Centroids(
        cosine(2), np.array([4, 9]), np.array([[0.0, 3.0], [0.0, -1.0]])
    )
    refined_centroids = refine_centroids(
        make_vectors_df(spark, [[1, 0], [-5, 0]]), initial_centroids, passes=3
    )
    assert refined_centroids.vectors.tolist() == initial_centroids.vectors.tolist()


def test_collect_raises_when_centroids_exceed_size_limit(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_CENTROID_BYTES", 64)
    centroids_df = make_vectors_df(spark, make_clustered_vectors(3)).selectExpr(
        "text_id AS list_id", "embedding AS centroid"
    )
    with pytest.raises(ValueError, match="At most 2 centroids"):
        Centroids.collect(centroids_df, cosine(8))


@pytest.fixture
def index(spark, tmp_path):
    vector_index = VectorIndex(spark, str(tmp_path / "index"), cosine(8))
    indexing.build_ivf_index(
        make_vectors_df(spark, make_clustered_vectors(200)), vector_index, lists=6
    )
    return vector_index


def test_build_is_noop_when_index_exists(spark, index):
    reopened_index = VectorIndex(spark, index.tables.path, index.space)
    indexing.build_ivf_index(
        make_vectors_df(spark, make_clustered_vectors(10, seed=5)),
        reopened_index,
        lists=2,
    )
    assert (len(reopened_index.centroids()), reopened_index.lists().count()) == (6, 200)


def test_search_prunes_partitions_to_probed_lists(spark, index):
    hits_df = index.search(make_questions_df(spark, make_clustered_vectors(1), [500]))
    (list_id,) = {hit.list_id for hit in hits_df.collect()}
    assert (
        f" = {list_id})"
        in get_executed_plan(hits_df).split("PartitionFilters: [")[1].split("]")[0]
    )


def test_updated_vector_moves_to_new_list_partition(spark, index):
    updated_text_id = index.lists().where("list_id = 0").first().text_id
    staged_row = (
        1,
        updated_text_id,
        "m",
        8,
        index.lists().where("list_id = 1").first().embedding,
        NOON,
    )
    texts_df = spark.range(1, 201).toDF("text_id")
    indexing.update_index(
        create_local_dataframe(spark, [staged_row], STAGED_VECTORS),
        texts_df,
        index,
        index.centroids(),
    )
    (file_name_row,) = (
        index.lists()
        .where(f"text_id = {updated_text_id}")
        .selectExpr("input_file_name()")
        .collect()
    )
    assert "/list_id=1/" in file_name_row[0]


def test_retraining_replaces_index_atomically(spark, index):
    original_assignments = collect_sorted_rows(index.lists(), "text_id", "list_id")
    with pytest.raises(PySparkException):
        index.replace(index.centroids(), make_vectors_df(spark, [[1.0] * 8, [1.0] * 7]))
    assert (
        collect_sorted_rows(
            VectorIndex(spark, index.tables.path, index.space).lists(),
            "text_id",
            "list_id",
        )
        == original_assignments
    )

    indexing.retrain_index(
        make_vectors_df(spark, make_clustered_vectors(30, seed=3), range(1000, 1030)),
        index,
        passes=2,
    )
    assert collect_sorted_rows(index.lists(), "text_id") == [
        (text_id,) for text_id in range(1000, 1030)
    ]
