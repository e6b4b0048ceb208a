"""DuckDB reference SQL for the expected results of the ``search`` queries."""

from tablescout.plans.ask_sql import PARSED_REQUESTS
from tablescout.plans.shared_sql import (
    LATEST_CRAWL,
    LOGGED_QUESTIONS,
    NON_ZERO_QUESTIONS,
    NON_ZERO_VECTORS,
    OBJECT_KEY_COLUMNS,
    TABLE,
    cosine,
    euclidean,
    with_hash_embedding,
    hits,
    is_non_zero,
    strip_whitespace,
    tokens,
)

_QUESTION_TOP_K = "coalesce(top_k, 12)"
_NON_ZERO_REQUESTS = f"(FROM {LOGGED_QUESTIONS} WHERE {is_non_zero()})"
_NAMES_AND_DESCRIPTION = "concat(table_name, ' ', column_name, ' ', description)"

NEAREST_ITEMS = f"""
SELECT rank, text_id, distance, {OBJECT_KEY_COLUMNS}, data_type, description
FROM ({hits("(FROM saved_questions ORDER BY question_id LIMIT 1)", "text_vectors", 12)})
JOIN object_texts USING (text_id)"""

KNN_JOIN = hits("saved_questions", "text_vectors", _QUESTION_TOP_K)

KNN_JOIN_COSINE = f"""
SELECT question_id AS request_id, rank, text_id, distance
FROM ({hits(_NON_ZERO_REQUESTS, f"(FROM {NON_ZERO_VECTORS} WHERE model = 'emb-v2')", 12, cosine())})"""

DISTINCT_OBJECT_SEARCH = f"""
WITH copies AS (
    SELECT text_id, embedding, min(text_id) OVER same AS object_id, count(*) OVER same AS n_copies
    FROM object_texts JOIN text_vectors USING (text_id)
    WINDOW same AS (PARTITION BY {OBJECT_KEY_COLUMNS}, if(table_name IS NULL, text_id, NULL))),
nearest_copies AS (
    SELECT question_id, top_k, text_id, {euclidean()} AS distance, n_copies FROM saved_questions q, copies v
    QUALIFY row_number() OVER (PARTITION BY question_id, object_id ORDER BY distance, text_id) = 1)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, text_id)::INT AS rank,
       text_id, distance, n_copies
FROM nearest_copies QUALIFY rank <= {_QUESTION_TOP_K}"""

INTENT_SCOPED_SEARCH = f"""
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, text_id)::INT AS rank,
       prefer_tables, text_id, obj_type, distance
FROM (SELECT question_id, top_k, prefer_tables, text_id, obj_type, {euclidean()} AS distance
      FROM (SELECT *, regexp_matches(lower(question), 'cədvəl|cedvel|table') AS prefer_tables FROM saved_questions) q,
           (FROM object_texts JOIN text_vectors USING (text_id)) v
      WHERE obj_type = 'table' OR NOT prefer_tables)
QUALIFY rank <= {_QUESTION_TOP_K}"""

_TOP_50_HITS = hits("saved_questions", "text_vectors", 50)

RANK_TABLES = f"""
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY points DESC, best_place)::INT AS rank,
       {TABLE}, points, n_hits, best_place
FROM (SELECT question_id, {TABLE}, sum(51 - rank)::BIGINT AS points, count(*) AS n_hits, min(rank) AS best_place
      FROM ({_TOP_50_HITS}) JOIN object_texts USING (text_id)
      WHERE (catalog || namespace || table_name) IS NOT NULL GROUP BY question_id, {TABLE})
QUALIFY rank <= 5"""

SEARCH_WITH_NAMES = f"""
WITH asked AS MATERIALIZED ({with_hash_embedding("(SELECT * EXCLUDE embedding FROM saved_questions)", "question", 256)}),
stored AS MATERIALIZED ({with_hash_embedding("object_texts", _NAMES_AND_DESCRIPTION, 256)})
{hits("asked", "stored", _QUESTION_TOP_K, f"round({euclidean()}, 6)")}"""

HYBRID_SEARCH = f"""
WITH postings AS (
    SELECT *, ln((SELECT count(*) FROM object_texts) / count(*) OVER (PARTITION BY token)) AS weight
    FROM (SELECT DISTINCT text_id, unnest({tokens(_NAMES_AND_DESCRIPTION)}) AS token FROM object_texts)),
by_word AS (
    SELECT question_id, text_id,
           row_number() OVER (PARTITION BY question_id ORDER BY round(sum(weight), 6) DESC, text_id)::INT AS word_place
    FROM (SELECT DISTINCT question_id, unnest({tokens("question")}) AS token FROM saved_questions)
    JOIN postings USING (token) GROUP BY question_id, text_id QUALIFY word_place <= 50),
fused AS (
    SELECT question_id, text_id, rank AS vector_place, word_place,
           round(coalesce(1 / (60 + rank), 0) + coalesce(1 / (60 + word_place), 0), 9) AS score
    FROM ({_TOP_50_HITS}) FULL JOIN by_word USING (question_id, text_id))
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, text_id)::INT AS rank,
       text_id, vector_place, word_place, score
FROM fused QUALIFY rank <= 12"""

RETRIEVAL_QUALITY = f"""
WITH firsts AS (
    SELECT question_id, min(rank) FILTER (table_name = wanted_table) AS place
    FROM saved_questions LEFT JOIN (FROM ({_TOP_50_HITS}) JOIN object_texts USING (text_id)) USING (question_id)
    WHERE wanted_table IS NOT NULL GROUP BY ALL)
SELECT k, count(question_id) AS n_questions, count(*) FILTER (place <= k) AS n_found,
       n_found / nullif(n_questions, 0) AS hit_rate, sum(if(place <= k, 1 / place, 0)) / nullif(n_questions, 0) AS mrr
FROM (VALUES (1), (3), (5), (12), (50)) cutoffs(k) LEFT JOIN firsts ON true GROUP BY k"""

METRIC_AGREEMENT = f"""
WITH by_length AS ({hits(NON_ZERO_QUESTIONS, "text_vectors", 12)}),
by_angle AS ({hits(NON_ZERO_QUESTIONS, NON_ZERO_VECTORS, 12, cosine())}),
paired AS (
    SELECT question_id, text_id, e.rank AS e_rank, c.rank AS c_rank
    FROM by_length e FULL JOIN by_angle c USING (question_id, text_id))
SELECT question_id, count(e_rank + c_rank)::INT AS n_shared, (count(*) FILTER (e_rank = c_rank))::INT AS n_same_rank,
       min(text_id) FILTER (e_rank = 1) AS first_euclidean, min(text_id) FILTER (c_rank = 1) AS first_cosine
FROM {NON_ZERO_QUESTIONS} LEFT JOIN paired USING (question_id) GROUP BY question_id"""

MOST_CITED_TABLES = f"""
SELECT {TABLE}, count(rank) AS n_hits, count(DISTINCT question_id) AS n_requests, count(*) FILTER (rank = 1) AS n_first,
       max(asked_at) AS last_cited_at
FROM object_texts
LEFT JOIN ({hits(LOGGED_QUESTIONS, "text_vectors", 12)}) USING (text_id)
LEFT JOIN {LOGGED_QUESTIONS} USING (question_id)
WHERE (catalog || namespace || table_name) IS NOT NULL GROUP BY ALL"""

UNANSWERED_QUESTIONS = f"""
SELECT request_id, asked_at, question, text_id AS nearest_text_id, distance
FROM ({hits(_NON_ZERO_REQUESTS, NON_ZERO_VECTORS, 1)}) JOIN ({PARSED_REQUESTS}) ON request_id = question_id
WHERE distance > 0.8"""

STALE_REFERENCES = f"""
WITH crawl AS {LATEST_CRAWL},
listed AS (
    SELECT {TABLE}, bool_or(command = 'describe') AND count(error) FILTER (command = 'describe') = 0 AS readable,
           list({strip_whitespace("col_name")} ORDER BY row_seq) FILTER (command = 'describe') AS names,
           list({strip_whitespace("data_type")} ORDER BY row_seq) FILTER (command = 'describe') AS types
    FROM crawl GROUP BY {TABLE})
SELECT question_id, rank, text_id,
       CASE WHEN readable IS NULL THEN 'table_gone' WHEN obj_type = 'table' OR NOT readable THEN NULL
            WHEN NOT list_contains(names, coalesce(column_name, '')) THEN 'column_gone'
            WHEN types[list_position(names, coalesce(column_name, ''))] <> coalesce(data_type, '') THEN 'type_changed'
       END AS problem
FROM ({hits("saved_questions", "text_vectors", 12)}) JOIN object_texts USING (text_id) LEFT JOIN listed USING ({TABLE})
WHERE obj_type IN ('table', 'column') AND (namespace || table_name) IS NOT NULL
  AND catalog IN (SELECT catalog FROM crawl) AND problem IS NOT NULL"""
