"""Evaluate trained models on held-out data and approximate statistics against exact values."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg, coalesce, lit

from tablescout.functions.vectors import cosine_similarity
from tablescout.models import column_types, reranker, word_vectors
from tablescout.models.topics import Topics
from tablescout.models.word_vectors import WordVectorEmbedder
from tablescout.operators.context import attach_texts
from tablescout.operators.retrieval import search
from tablescout.plans import learning
from tablescout.plans.inputs import read_store_contents, read_saved_questions
from tablescout.plans.store import similar_columns, store_profile
from tablescout.search import knn, leaders
from tablescout.search.matrices import normalize_rows
from tablescout.session import create_local_dataframe
from tests.support import (
    compute_pairwise_distances,
    make_clustered_vectors,
    get_executed_plan,
    make_questions_df,
    read_pandas,
    collect_sorted_rows,
    make_text_row,
)


def test_topic_clusters_are_non_empty_and_compact(spark, data_dir):
    requests = (
        read_pandas(data_dir, "ask_requests")
        .drop_duplicates("request_id")
        .dropna(subset="embedding")
    )
    assignments = learning.question_topics(spark, data_dir).toPandas().merge(requests)
    vectors = np.stack(assignments.embedding).astype(float)
    assert len(assignments) == sum(vector.any() for vector in requests.embedding)
    assert sorted(assignments.topic_id.unique()) == list(range(20))
    assert (
        assignments.groupby(assignments.embedding.map(bytes)).topic_id.nunique().max()
        == 1
    )
    for _, topic in assignments.groupby("topic_id"):
        members = vectors[topic.index]
        assert set(topic.topic_size) == {len(topic)}
        np.testing.assert_allclose(
            topic.distance,
            compute_pairwise_distances([members.mean(axis=0)], members)[0],
            atol=1e-12,
        )
    assert (assignments.distance**2).sum() < 0.65 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def test_reloaded_topic_model_gives_same_assignments(spark, tmp_path):
    topics = Topics.fit(
        make_questions_df(spark, make_clustered_vectors(80), [1] * 80), 8, n_topics=4
    )
    topics.save(spark, str(tmp_path / "topics"))
    new_questions_df = make_questions_df(
        spark, make_clustered_vectors(20, seed=1), [1] * 20
    )
    assert collect_sorted_rows(
        Topics.load(spark, str(tmp_path / "topics"), 8).assign(new_questions_df)
    ) == collect_sorted_rows(topics.assign(new_questions_df))


def test_reranking_improves_mrr_on_held_out_questions(spark, large_data_dir):
    hits = learning.rerank_hits(spark, large_data_dir).toPandas()
    sorted_hits = hits.sort_values(
        ["question_id", "score", "old_rank"], ascending=[True, False, True]
    )
    assert (
        sorted_hits.new_rank == sorted_hits.groupby("question_id").cumcount() + 1
    ).all()
    assert set(hits.groupby("question_id").size()) == {50}

    held_out = hits[hits.held_out].merge(read_pandas(large_data_dir, "saved_questions"))
    held_out = held_out.merge(read_pandas(large_data_dir, "object_texts"))
    best_ranks = (
        held_out[held_out.table_name == held_out.wanted_table]
        .groupby("question_id")[["old_rank", "new_rank"]]
        .min()
    )
    assert (1 / best_ranks.new_rank).sum() > 1.15 * (1 / best_ranks.old_rank).sum()


def test_reranker_preserves_order_without_labels(spark, awkward_dir):
    questions_df = read_saved_questions(spark, awkward_dir)
    store = read_store_contents(spark, awkward_dir)
    hits_df = attach_texts(search(questions_df, store), store.texts)
    model = reranker.fit_reranker(
        hits_df, questions_df.withColumn("wanted_table", lit(None).cast("string"))
    )
    assert all(
        old == new
        for old, new in collect_sorted_rows(
            reranker.rerank_hits(hits_df, questions_df, model), "rank", "new_rank"
        )
    )


def test_type_model_beats_majority_baseline_on_held_out_columns(spark, data_dir):
    columns = learning.predict_column_type(spark, data_dir).toPandas()
    held_out = columns[columns.held_out].dropna(subset="declared")
    assert set(columns.predicted) <= set(columns[~columns.held_out].declared.dropna())
    assert (
        held_out.predicted == held_out.declared
    ).mean() > held_out.declared.value_counts(normalize=True).max() + 0.4


@pytest.mark.parametrize("declared", [None, "int"])
def test_type_model_handles_zero_or_one_class(spark, tmp_path, declared):
    rows = [([1.0, 0.0], declared), ([0.0, 0.0], None)]
    columns_df = create_local_dataframe(
        spark, rows, "embedding array<float>, declared string"
    )
    if model := column_types.fit_type_model(columns_df):
        model.save(str(tmp_path / "model"))
        model = PipelineModel.load(str(tmp_path / "model"))
    assert (
        collect_sorted_rows(column_types.predict_types(columns_df, model), "predicted")
        == [(declared,)] * 2
    )


def test_local_embedder_approximates_hosted_model_on_held_out_descriptions(
    spark, data_dir
):
    texts = learning.train_text_embedder(spark, data_dir).toPandas()
    assert len(texts) == read_pandas(data_dir, "object_texts").description.count()
    assert set(np.linalg.norm(np.stack(texts.embedding), axis=1).round(5)) <= {0, 1}
    assert texts[texts.held_out].similarity.mean() > 0.8
    joined = texts.dropna(subset="similarity").merge(
        read_pandas(data_dir, "text_vectors"), on="text_id"
    )
    targets = np.stack(joined.embedding_y)
    cosines = (np.stack(joined.embedding_x) * targets).sum(axis=1) / np.linalg.norm(
        targets, axis=1
    )
    np.testing.assert_allclose(joined.similarity, cosines, atol=1e-5)


def test_local_embedder_learns_large_uniform_vocabulary(spark):
    rng = np.random.default_rng(0)
    true_vectors = rng.normal(size=(10_000, 8))
    texts = rng.integers(10_000, size=(16_000, 4))
    rows = [
        (" ".join(f"w{word}" for word in text), true_vectors[text].sum(axis=0).tolist())
        for text in texts
    ]
    schema = "description string, target array<float>"
    train_df = create_local_dataframe(spark, rows[500:], schema)
    test_df = create_local_dataframe(spark, rows[:500], schema)
    embedder = WordVectorEmbedder.fit(
        train_df.withColumnRenamed("target", "embedding"), 8, "local"
    )
    similarity = coalesce(cosine_similarity("embedding", "target"), lit(0))
    assert embedder.vectors.count() == len(np.unique(texts[500:]))
    assert embedder.embed(test_df, "description").agg(avg(similarity)).first()[0] > 0.9


def test_local_embedder_solves_ridge_regression_without_broadcast(
    result_of, monkeypatch, configure
):
    plans = []
    original_checkpoint = word_vectors.checkpoint

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        word_vectors, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    texts = ["a", "b", "a b", "b c", "c a", "c", "a a", "?"]
    targets = np.random.default_rng(0).normal(size=(len(texts), 64)).astype(np.float32)
    actual = result_of(
        lambda *args: record_plan(learning.train_text_embedder(*args)),
        object_texts=[make_text_row(n, text) for n, text in enumerate(texts)],
        text_vectors=[
            (n, "emb-v2", 64, target.tolist()) for n, target in enumerate(targets)
        ],
    )
    features = normalize_rows(
        np.array([[word in text for word in "abc"] for text in texts], float)
    )
    weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(3), features.T @ normalize_rows(targets)
    )
    np.testing.assert_allclose(
        [row[2] for row in actual], normalize_rows(features @ weights), atol=1e-5
    )
    assert not any("Broadcast" in plan for plan in plans)


def test_reloaded_embedder_combines_known_word_vectors(spark, tmp_path):
    rows = [("Hesab", [2.0, 0.0]), ("kredit!", [0.0, 1.0])]
    train_df = create_local_dataframe(
        spark, rows, "description string, embedding array<float>"
    )
    WordVectorEmbedder.fit(train_df, 2, "local").save(str(tmp_path / "model"))
    embedder = WordVectorEmbedder.load(spark, str(tmp_path / "model"))
    known, unknown = embedder.embed(
        create_local_dataframe(spark, zip(["kredit HESAB", "other"]), "text string"),
        "text",
    ).collect()
    assert (embedder.model, embedder.dims) == ("local", 2)
    assert known.embedding == pytest.approx([0.5**0.5] * 2)
    assert unknown.embedding == [0.0, 0.0]


def test_similar_columns_finds_nearest_in_other_tables_regardless_of_strategy(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(leaders, "VECTORS_PER_LEADER", 50)
    columns = read_pandas(data_dir, "object_texts").merge(
        read_pandas(data_dir, "text_vectors")
    )
    columns = columns[
        (columns.obj_type == "column")
        & (columns.model == "emb-v2")
        & columns.embedding.map(np.any)
    ]
    columns = columns.dropna(subset="table_name").set_index("text_id")
    distances = compute_pairwise_distances(
        np.stack(columns.embedding), np.stack(columns.embedding), "cosine", 6
    )
    distances[np.equal.outer(columns.table_name.values, columns.table_name.values)] = (
        np.inf
    )

    actual = (
        similar_columns(spark, data_dir)
        .toPandas()
        .sort_values(["text_id", "distance", "neighbour_id"])
    )
    query_indices = columns.index.get_indexer(actual.text_id)
    neighbour_indices = columns.index.get_indexer(actual.neighbour_id)
    assert actual["rank"].tolist() == [1, 2, 3, 4, 5] * len(columns)
    np.testing.assert_allclose(
        actual.distance, distances[query_indices, neighbour_indices], atol=1e-9
    )
    assert (
        actual.distance <= np.sort(distances, axis=1)[query_indices, 4] + 1e-9
    ).mean() >= 0.9

    monkeypatch.setattr(knn, "MAX_BROADCAST_QUESTIONS", 10)
    monkeypatch.setattr(leaders, "MAX_LEADERS_PER_TASK", 5)
    assert collect_sorted_rows(similar_columns(spark, data_dir)) == list(
        actual.itertuples(index=False, name=None)
    )


def test_store_profile_approximates_exact_statistics(spark, large_data_dir):
    texts = read_pandas(large_data_dir, "object_texts").merge(
        read_pandas(large_data_dir, "text_vectors"), how="left"
    )
    groups = dict(list(texts.fillna({"catalog": "?"}).groupby(["catalog", "obj_type"])))
    profile = store_profile(spark, large_data_dir).fillna({"catalog": "?"}).collect()
    assert len(profile) == len(groups)
    for row in profile:
        group = groups[row.catalog, row.obj_type]
        lengths = group.description.dropna().str.len()
        assert (row.n_texts, row.n_with_vector) == (len(group), group.model.count())
        assert row.distinct_descriptions == pytest.approx(
            group.description.nunique(), rel=0.05, abs=2
        )
        for quantile, length in ((0.5, row.length_p50), (0.99, row.length_p99)):
            assert (
                (lengths < length).mean() - 0.005
                <= quantile
                <= (lengths <= length).mean() + 0.005
            )
