"""Search operators for the store. Questions are rows of (question_id, question, top_k, embedding)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from tablescout.functions.text import tokens
from tablescout.models.embedding import Embedder, embed_texts
from tablescout.operators.context import attach_texts, is_table
from tablescout.operators.joins import null_safe_join, top_n_per_group, union_all
from tablescout.operators.questions import detect_table_intent, with_top_k
from tablescout.schemas import OBJECT_KEY, TABLE_KEY
from tablescout.search.knn import knn_join
from tablescout.search.space import euclidean
from tablescout.session import checkpoint, repartition_if_small
from tablescout.sources.store import Contents

# Rank constant for reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
FUSION_OFFSET = 60
WORD_SCORE_DECIMALS = 6


def search(questions: DataFrame, store: Contents) -> DataFrame:
    """Return each question's ``top_k`` nearest vectors by Euclidean distance, regardless of embedding model."""
    return knn_join(questions, store.vectors, euclidean(store.dims))


def distinct_object_search(questions: DataFrame, store: Contents) -> DataFrame:
    """Search and keep only the nearest hit per object, so duplicates do not displace other results."""
    object_texts = store.texts.join(store.vectors, "text_id", "left_semi").dropna(
        subset="table_name"
    )
    objects = object_texts.groupBy(*OBJECT_KEY).agg(
        F.min("text_id").alias("group_id"), count("*").alias("n_copies")
    )
    duplicates = null_safe_join(
        object_texts, objects.filter(col("n_copies") > 1), OBJECT_KEY, "inner"
    )
    duplicates = checkpoint(duplicates.select("text_id", "group_id", "n_copies"))
    vectors = store.vectors.join(duplicates, "text_id", "left").withColumn(
        "group_id", coalesce("group_id", "text_id")
    )
    hits = knn_join(questions, vectors, euclidean(store.dims), per_group=1)
    hits_with_counts = (
        hits.drop("group_id")
        .join(duplicates, "text_id", "left")
        .fillna({"n_copies": 1})
    )
    return hits_with_counts.select(
        "question_id", "rank", "text_id", "distance", "n_copies"
    )


def intent_scoped_search(questions: DataFrame, store: Contents) -> DataFrame:
    """Search only table items for questions with table intent, and all items for other questions."""
    questions = detect_table_intent(questions)
    table_vectors = store.vectors.join(
        store.texts.filter(is_table()), "text_id", "left_semi"
    )

    def search_by_intent(vectors: DataFrame, prefer_tables: bool) -> DataFrame:
        hits = knn_join(
            questions.filter(col("prefer_tables") == prefer_tables),
            vectors,
            euclidean(store.dims),
        )
        flag = lit(prefer_tables).alias("prefer_tables")
        return attach_texts(hits, store.texts).select(
            "question_id", "rank", flag, "text_id", "obj_type", "distance"
        )

    return union_all(
        search_by_intent(table_vectors, True), search_by_intent(store.vectors, False)
    )


def rank_tables(
    questions: DataFrame, store: Contents, n_hits: int = 50, n_tables: int = 5
) -> DataFrame:
    """Return each question's top tables by Borda count, where higher-ranked hits give their table more points."""
    hits = attach_texts(
        search(with_top_k(questions, n_hits), store), store.texts
    ).dropna(subset=TABLE_KEY)
    table_scores = hits.groupBy("question_id", *TABLE_KEY).agg(
        F.sum(n_hits + 1 - col("rank")).alias("points"),
        count("*").alias("n_hits"),
        F.min("rank").alias("best_place"),
    )
    top_tables = top_n_per_group(
        table_scores, ["question_id"], [desc("points"), "best_place"], n_tables
    )
    return top_tables.select(
        "question_id", "rank", *TABLE_KEY, "points", "n_hits", "best_place"
    )


def _prepend_object_names(texts: DataFrame) -> DataFrame:
    """Concatenate the table name, column name and description into ``text``, skipping nulls."""
    text = concat_ws(" ", "table_name", "column_name", "description")
    return repartition_if_small(texts, "text_id").select("text_id", text.alias("text"))


def search_with_names(
    questions: DataFrame, texts: DataFrame, embedder: Embedder
) -> DataFrame:
    """Search embeddings of names plus descriptions, so a commented column can also be found by name."""
    vectors = embed_texts(_prepend_object_names(texts), "text", embedder)
    embedded_questions = embed_texts(questions, "question", embedder)
    succeeded = col("error").isNull()
    return knn_join(
        embedded_questions.filter(succeeded),
        vectors.filter(succeeded),
        euclidean(embedder.dims, decimals=6),
    )


def keyword_search(questions: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return each question's top ``k`` texts by the summed inverse document frequency (IDF) of matching tokens.

    Texts containing the same set of question tokens get the same score for every question, so they are
    grouped into a profile. Each profile keeps its ``k`` lowest text ids and is scored once per question,
    and only if it could reach that question's top ``k``.
    """
    question_tokens = questions.select(
        "question_id", explode(array_distinct(tokens("question"))).alias("token")
    )
    postings = _prepend_object_names(texts).select(
        "text_id", explode(array_distinct(tokens("text"))).alias("token")
    )
    matched = postings.join(question_tokens, "token", "left_semi")
    matched = checkpoint(
        matched.groupBy("text_id").agg(
            sort_array(collect_list("token")).alias("tokens")
        )
    )
    idf_weights = (
        matched.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            log(texts.count() / count("*")).alias("weight"), count("*").alias("n_texts")
        )
    )
    profiles = (
        top_n_per_group(matched, ["tokens"], ["text_id"], k)
        .groupBy("tokens")
        .agg(
            F.min("text_id").alias("profile"), collect_list("text_id").alias("text_ids")
        )
    )
    scores = _word_scores(
        null_safe_join(question_tokens, idf_weights, ["token"], "inner"),
        profiles.drop("text_ids"),
        k,
    )
    top_profiles = top_n_per_group(
        scores, ["question_id"], [desc("score"), "profile"], k
    ).join(profiles, "profile")
    candidates = top_profiles.select(
        "question_id", "score", explode("text_ids").alias("text_id")
    )
    return top_n_per_group(candidates, ["question_id"], [desc("score"), "text_id"], k)


def _word_scores(asked: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """Return (question_id, profile, score) for the profiles that can reach a question's top ``k``.

    Uses MaxScore pruning (Turtle and Flood, 1995). If a token occurs in at least ``k`` texts, its weight is
    a lower bound on the ``k``-th highest score. The most frequent tokens, whose weights sum to less than
    that threshold, are non-essential: they generate no candidates and only add to the scores of profiles
    matched by rarer tokens.
    """
    question_window = Window.partitionBy("question_id")
    threshold = F.max(when(col("n_texts") >= k, col("weight")).otherwise(0)).over(
        question_window
    )
    cumulative_weight = F.sum("weight").over(question_window.orderBy("weight", "token"))
    asked = asked.withColumn(
        "leads", cumulative_weight >= threshold - 2 / 10**WORD_SCORE_DECIMALS
    )
    non_essential_terms = collect_list(
        when(~col("leads"), struct("token", "weight"))
    ).alias("common")
    partial_scores = (
        profiles.select("profile", explode("tokens").alias("token"))
        .join(asked.filter("leads"), "token")
        .groupBy("question_id", "profile")
        .agg(F.sum("weight").alias("score"))
    )
    candidates = null_safe_join(
        null_safe_join(partial_scores, profiles, ["profile"]),
        asked.groupBy("question_id").agg(non_essential_terms),
        ["question_id"],
    )
    matched_terms = F.filter(
        "common", lambda term: array_contains("tokens", term["token"])
    )
    score = aggregate(matched_terms, "score", lambda acc, term: acc + term["weight"])
    return candidates.select(
        "question_id", "profile", F.round(score, WORD_SCORE_DECIMALS).alias("score")
    )


def hybrid_search(
    questions: DataFrame, store: Contents, list_length: int = 50, k: int = 12
) -> DataFrame:
    """Combine vector search and ``keyword_search`` by reciprocal rank fusion, so exact names also match."""
    vector_hits = search(with_top_k(questions, list_length), store).withColumn(
        "vector_place", col("rank")
    )
    keyword_hits = keyword_search(questions, store.texts, list_length).withColumn(
        "word_place", col("rank")
    )
    fused = (
        union_all(vector_hits, keyword_hits, fill_missing=True)
        .groupBy("question_id", "text_id")
        .agg(
            F.min("vector_place").alias("vector_place"),
            F.min("word_place").alias("word_place"),
            F.round(F.sum(1 / (FUSION_OFFSET + col("rank"))), 9).alias("score"),
        )
    )
    top_hits = top_n_per_group(fused, ["question_id"], [desc("score"), "text_id"], k)
    return top_hits.select(
        "question_id", "rank", "text_id", "vector_place", "word_place", "score"
    )
