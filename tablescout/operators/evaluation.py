"""Search quality metrics and usage reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tablescout.functions.text import null_to_empty, strip
from tablescout.functions.vectors import is_nonzero
from tablescout.operators.context import attach_texts
from tablescout.operators.crawls import is_plain_describe
from tablescout.operators.joins import null_safe_join, prefilter_by_keys, union_all
from tablescout.operators.questions import (
    DEFAULT_TOP_K,
    get_requests_with_embedding,
    extract_question_text,
    with_top_k,
)
from tablescout.operators.retrieval import search
from tablescout.schemas import TABLE_KEY
from tablescout.search.clustering import Centroids, assign_lists
from tablescout.search.knn import knn_join
from tablescout.search.space import cosine, euclidean
from tablescout.session import checkpoint
from tablescout.sources.store import Contents


def retrieval_quality(
    questions: DataFrame, store: Contents, cutoffs: Sequence[int] = (1, 3, 5, 12, 50)
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank at each cutoff for questions labelled with a ``wanted_table``."""
    labelled = questions.dropna(subset="wanted_table")
    labels = labelled.select("question_id", col("wanted_table").alias("table_name"))
    hits = attach_texts(search(with_top_k(labelled, max(cutoffs)), store), store.texts)
    best_ranks = (
        labels.join(hits, labels.columns, "left")
        .groupBy("question_id")
        .agg(F.min("rank").alias("rank"))
    )

    def metrics_at(k: int):
        in_top_k = col("rank") <= k
        return struct(
            lit(k).alias("k"),
            count("*").alias("n_questions"),
            count_if(in_top_k).alias("n_found"),
            try_divide(count_if(in_top_k), count("*")).alias("hit_rate"),
            avg(when(in_top_k, 1 / col("rank")).otherwise(0.0)).alias("mrr"),
        )

    return best_ranks.agg(array(*map(metrics_at, cutoffs)).alias("rows")).select(
        inline("rows")
    )


def metric_agreement(
    questions: DataFrame, vectors: DataFrame, dims: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare each question's Euclidean top ``k`` with the cosine top ``k`` that the index serves."""
    questions = with_top_k(questions.filter(is_nonzero()), k)

    def collect_ranked_ids(hits: DataFrame, name: str) -> DataFrame:
        ids = sort_array(collect_list(struct("rank", "text_id")))["text_id"]
        return hits.groupBy("question_id").agg(ids.alias(name))

    euclidean_df = collect_ranked_ids(
        knn_join(questions, vectors, euclidean(dims)), "euclidean"
    )
    cosine_df = collect_ranked_ids(
        knn_join(questions, vectors.filter(is_nonzero()), cosine(dims)), "cosine"
    )
    rankings = questions.join(euclidean_df, "question_id", "left").join(
        cosine_df, "question_id", "left"
    )
    euclidean_ids = coalesce("euclidean", array())
    cosine_ids = coalesce("cosine", array())
    return rankings.select(
        "question_id",
        size(array_intersect(euclidean_ids, cosine_ids)).alias("n_shared"),
        size(
            F.filter(euclidean_ids, lambda text_id, i: text_id == get(cosine_ids, i))
        ).alias("n_same_rank"),
        get(euclidean_ids, 0).alias("first_euclidean"),
        get(cosine_ids, 0).alias("first_cosine"),
    )


def recall_by_probes(
    questions: DataFrame,
    vectors: DataFrame,
    centroids: Centroids,
    probe_counts: Sequence[int] = (1, 3, 10, 30, 100),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """For each number of IVF lists probed, report the number of vectors scanned and recall against exact search."""
    questions = with_top_k(
        questions.filter(is_nonzero()).select("question_id", "embedding"), k
    )
    vectors = vectors.filter(is_nonzero()).select("text_id", "embedding")
    assignments = checkpoint(
        assign_lists(vectors, centroids).select("text_id", "list_id")
    )
    list_sizes = assignments.groupBy("list_id").agg(count("*").alias("n_vectors"))
    exact_hits = knn_join(questions, vectors, centroids.space).join(
        assignments, "text_id"
    )
    exact_hits = exact_hits.groupBy("question_id", "list_id").agg(
        count("*").alias("n_hits")
    )
    probed = questions.select(
        "question_id", posexplode(centroids.nearest_lists(max(probe_counts)))
    )
    probed = probed.select("question_id", "col.list_id", (col("pos") + 1).alias("rank"))
    probe_stats = null_safe_join(probed, list_sizes, ["list_id"]).join(
        exact_hits, ["question_id", "list_id"], "full"
    )

    def metrics_at(probes: int):
        def sum_where(column: str, condition=col("rank") <= probes):
            return coalesce(F.sum(when(condition, col(column))), lit(0))

        n_true = sum_where("n_hits", lit(True))
        return struct(
            lit(probes).alias("probes"),
            sum_where("n_vectors").alias("n_scanned"),
            n_true.alias("n_true"),
            sum_where("n_hits").alias("n_found"),
            try_divide(sum_where("n_hits"), n_true).alias("recall"),
        )

    return probe_stats.agg(array(*map(metrics_at, probe_counts)).alias("rows")).select(
        inline("rows")
    )


def most_cited_tables(
    requests: DataFrame, store: Contents, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Replay the request log and count the hits for each stored table, including tables with no hits."""
    questions = get_requests_with_embedding(requests)
    texts = store.texts.dropna(subset=TABLE_KEY)
    hits = attach_texts(search(with_top_k(questions, k), store), texts)
    per_request = hits.groupBy("question_id", *TABLE_KEY).agg(
        count("*").alias("n_hits"), F.min("rank").alias("rank")
    )
    citations = per_request.join(
        questions.select("question_id", "asked_at"), "question_id"
    )
    return (
        union_all(
            citations,
            texts.select(*TABLE_KEY, lit(0).alias("n_hits")),
            fill_missing=True,
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("n_hits").alias("n_hits"),
            count("question_id").alias("n_requests"),
            count_if(col("rank") == 1).alias("n_first"),
            F.max("asked_at").alias("last_cited_at"),
        )
    )


def unanswered_questions(
    requests: DataFrame, vectors: DataFrame, dims: int, max_distance: float = 0.8
) -> DataFrame:
    """Find catalog coverage gaps: logged requests whose nearest vector is farther than ``max_distance``."""
    questions = with_top_k(
        get_requests_with_embedding(requests).filter(is_nonzero()), 1
    )
    misses = knn_join(questions, vectors.filter(is_nonzero()), euclidean(dims)).filter(
        col("distance") > max_distance
    )
    misses = misses.withColumnsRenamed(
        {"question_id": "request_id", "text_id": "nearest_text_id"}
    )
    columns = (
        "request_id",
        "asked_at",
        extract_question_text().alias("question"),
        "nearest_text_id",
        "distance",
    )
    return requests.join(misses, "request_id").select(*columns).distinct()


def stale_references(
    questions: DataFrame, store: Contents, crawl: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return hits that are stale according to the latest ``crawl``: 'table_gone', 'column_gone' or 'type_changed'."""
    hits = attach_texts(search(with_top_k(questions, k), store), store.texts)
    hits = (
        hits.filter(col("obj_type").isin("table", "column"))
        .dropna(subset=TABLE_KEY)
        .drop("description")
    )
    hits = null_safe_join(
        hits, crawl.select("catalog").distinct(), ["catalog"], "left_semi"
    )
    hits = checkpoint(hits.withColumn("column_name", null_to_empty("column_name")))
    crawl = prefilter_by_keys(crawl, hits, TABLE_KEY)

    is_readable = bool_or(is_plain_describe()) & ~bool_or(
        is_plain_describe() & col("error").isNotNull()
    )
    tables = crawl.groupBy(*TABLE_KEY).agg(is_readable.alias("readable"))
    columns = (
        crawl.filter(is_plain_describe())
        .groupBy(*TABLE_KEY, strip("col_name").alias("column_name"))
        .agg(min_by(strip("data_type"), "row_seq").alias("crawled_type"))
    )
    can_check_column = (col("obj_type") == "column") & col("readable")
    problem = (
        when(col("readable").isNull(), "table_gone")
        .when(can_check_column & col("crawled_type").isNull(), "column_gone")
        .when(
            can_check_column & (col("crawled_type") != null_to_empty("data_type")),
            "type_changed",
        )
    )
    joined = null_safe_join(
        null_safe_join(hits, tables, TABLE_KEY), columns, (*TABLE_KEY, "column_name")
    )
    return joined.select(
        "question_id", "rank", "text_id", problem.alias("problem")
    ).dropna(subset="problem")
