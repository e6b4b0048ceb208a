"""DuckDB reference SQL for the ``index`` queries that use fixed initial centroids."""

from tablescout.plans.shared_sql import (
    NON_ZERO_QUESTIONS,
    NON_ZERO_VECTORS,
    cosine,
    hits,
    is_non_zero,
)

FIRST_CENTROIDS = f"""(
SELECT min(text_id) AS list_id, embedding::DOUBLE[] AS centroid FROM {NON_ZERO_VECTORS}
GROUP BY embedding ORDER BY list_id LIMIT 100)"""


def rank_lists_by_distance(
    source: str, key_column: str, centroids: str = FIRST_CENTROIDS
) -> str:
    """Return SQL that ranks all IVF lists for each row by centroid ``distance``, with the 1-based rank in ``place``."""
    return f"""(
    SELECT {key_column}, list_id, {cosine("embedding", "centroid")} AS distance,
           row_number() OVER (PARTITION BY {key_column} ORDER BY distance, list_id) AS place
    FROM {source}, {centroids})"""


def _assign_to_lists(centroids: str = FIRST_CENTROIDS) -> str:
    ranked_lists = rank_lists_by_distance(NON_ZERO_VECTORS, "text_id", centroids)
    return f"""(
    SELECT text_id, list_id, distance, embedding FROM {ranked_lists} JOIN text_vectors USING (text_id) WHERE place = 1)"""


def _update_centroids(centroids: str) -> str:
    return f"""(
    SELECT list_id, if({is_non_zero("mean")}, mean, centroid) AS centroid
    FROM {centroids} LEFT JOIN (
        SELECT list_id, list(value ORDER BY element) AS mean
        FROM (SELECT list_id, element, avg(value / norm) AS value
              FROM (SELECT list_id, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS element,
                           sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
                    FROM {_assign_to_lists(centroids)})
              GROUP BY list_id, element)
        GROUP BY list_id) USING (list_id))"""


_RANKED_QUESTION_LISTS = rank_lists_by_distance(NON_ZERO_QUESTIONS, "question_id")

IVF_SEARCH_GIVEN_CENTROIDS = f"""
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY {cosine()}, text_id)::INT AS rank,
       list_id, text_id, {cosine()} AS distance
FROM saved_questions q JOIN {_RANKED_QUESTION_LISTS} USING (question_id) JOIN {_assign_to_lists()} v USING (list_id)
WHERE place = 1 QUALIFY rank <= coalesce(top_k, 12)"""

IVF_RECALL_BY_PROBES = f"""
WITH scanned AS (
    SELECT place, count(*) AS n_vectors, count(rank) AS n_hits
    FROM {_RANKED_QUESTION_LISTS} JOIN {_assign_to_lists()} USING (list_id)
    LEFT JOIN ({hits(NON_ZERO_QUESTIONS, NON_ZERO_VECTORS, 12, cosine())}) USING (question_id, text_id)
    GROUP BY place)
SELECT probes, coalesce(sum(n_vectors) FILTER (place <= probes), 0)::BIGINT AS n_scanned,
       coalesce(sum(n_hits), 0)::BIGINT AS n_true, coalesce(sum(n_hits) FILTER (place <= probes), 0)::BIGINT AS n_found,
       n_found / nullif(n_true, 0) AS recall
FROM (VALUES (1), (3), (10), (30), (100)) settings(probes) LEFT JOIN scanned ON true GROUP BY probes"""

IVF_REFINE_CENTROIDS = f"""
WITH pass_0 AS MATERIALIZED {FIRST_CENTROIDS},
{", ".join(f"pass_{n + 1} AS MATERIALIZED {_update_centroids(f'pass_{n}')}" for n in range(10))}
SELECT text_id, before.list_id AS first_list_id, after.list_id, after.distance
FROM {_assign_to_lists("pass_0")} before JOIN {_assign_to_lists("pass_10")} after USING (text_id)"""
