"""DuckDB reference SQL for the expected results of the ``store`` queries."""

from tablescout.plans.harvest_sql import NUMBERED_LATEST_ITEMS
from tablescout.plans.shared_sql import (
    ITEM_COLUMNS,
    LATEST_CRAWL,
    OBJECT_KEY_COLUMNS,
    TABLE,
    cosine,
    is_non_zero,
)

_MAX_TEXT_ID = "(SELECT coalesce(max(text_id), 0) FROM object_texts)"

CREATE_SEARCH_STORE = f"""
SELECT text_id, {ITEM_COLUMNS}, model, dims, embedding FROM object_texts LEFT JOIN text_vectors USING (text_id)"""

LOAD_STORE_INTO_DATABASE = CREATE_SEARCH_STORE

APPEND_HARVEST_TO_STORE = f"""
SELECT text_id, {ITEM_COLUMNS}, model, false AS is_new FROM ({CREATE_SEARCH_STORE})
UNION ALL SELECT text_id + {_MAX_TEXT_ID}, {ITEM_COLUMNS}, 'hash-64', true FROM ({NUMBERED_LATEST_ITEMS})"""

UPSERT_HARVEST_INTO_STORE = f"""
WITH stored AS ({CREATE_SEARCH_STORE}),
harvested AS (FROM ({NUMBERED_LATEST_ITEMS}) QUALIFY row_number() OVER (PARTITION BY {OBJECT_KEY_COLUMNS} ORDER BY row_seq) = 1),
newest AS (FROM stored QUALIFY text_id = max(text_id) OVER (PARTITION BY {OBJECT_KEY_COLUMNS})),
matched AS (
    SELECT h.* EXCLUDE text_id, s.text_id,
           CASE WHEN s.text_id IS NULL THEN 'inserted'
                WHEN h.data_type IS DISTINCT FROM s.data_type THEN 'updated'
                WHEN h.description IS DISTINCT FROM s.description THEN 'updated'
                ELSE 'unchanged' END AS action,
           if(h.description = s.description, s.model, 'hash-64') AS model
    FROM harvested h
    LEFT JOIN newest s ON {" AND ".join(f"h.{name} IS NOT DISTINCT FROM s.{name}" for name in OBJECT_KEY_COLUMNS.split(", "))})
SELECT text_id, {ITEM_COLUMNS}, action, model FROM matched WHERE action = 'updated'
UNION ALL
SELECT {_MAX_TEXT_ID} + row_number() OVER (ORDER BY {TABLE}, row_seq), {ITEM_COLUMNS}, action, model
FROM matched WHERE action = 'inserted'
UNION ALL
SELECT text_id, {ITEM_COLUMNS}, coalesce(action, 'kept'), model
FROM stored LEFT JOIN (SELECT text_id, action FROM matched) USING (text_id) WHERE action IS DISTINCT FROM 'updated'"""

VALIDATE_VECTORS = """
SELECT result_id, text_id, len(embedding)::INT AS n_elements,
       CASE WHEN text_id IS NULL THEN 'null_text_id' WHEN model IS NULL THEN 'null_model'
            WHEN dims IS NULL THEN 'null_dims' WHEN embedding IS NULL THEN 'null_embedding'
            WHEN len(embedding) <> 64 THEN 'wrong_length' WHEN dims <> 64 THEN 'wrong_dims'
            WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'not_finite' END AS reject_reason
FROM staged_vectors"""

MERGE_STAGED_VECTORS = f"""
WITH winners AS (
    FROM staged_vectors
    WHERE text_id IN (SELECT text_id FROM object_texts)
      AND result_id IN (SELECT result_id FROM ({VALIDATE_VECTORS}) WHERE reject_reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY embedded_at DESC, result_id DESC) = 1)
SELECT text_id, model, dims, embedding,
       if(text_id IN (SELECT text_id FROM text_vectors), 'updated', 'inserted') AS action, result_id
FROM winners
UNION ALL SELECT *, 'kept', NULL FROM text_vectors ANTI JOIN winners USING (text_id)"""

DEDUPE_STORE = f"""
SELECT text_id, {ITEM_COLUMNS}, model IS NOT NULL AS has_vector, count(*) OVER copies - 1 AS n_removed
FROM ({CREATE_SEARCH_STORE})
WINDOW copies AS (PARTITION BY {OBJECT_KEY_COLUMNS}, if(table_name IS NULL, text_id, NULL))
QUALIFY row_number() OVER (copies ORDER BY model IS NULL, text_id DESC) = 1"""

CASCADE_DELETE_DROPPED_TABLES = f"""
WITH dropped AS (
    SELECT text_id FROM object_texts ANTI JOIN {LATEST_CRAWL} USING ({TABLE})
    WHERE source_ref IN ('describe', 'describe_extended') AND namespace IS NOT NULL AND table_name IS NOT NULL
      AND catalog IN (SELECT catalog FROM describe_rows))
SELECT 'texts' AS store_table, text_id FROM object_texts ANTI JOIN dropped USING (text_id)
UNION ALL SELECT 'vectors', text_id FROM text_vectors ANTI JOIN dropped USING (text_id)"""

BACKFILL_MISSING_VECTORS = f"""
WITH stored AS ({CREATE_SEARCH_STORE}),
donors AS (FROM stored WHERE model = 'emb-v2' QUALIFY text_id = min(text_id) OVER (PARTITION BY description))
SELECT s.text_id, s.model AS old_model,
       CASE WHEN s.description IS NULL THEN 'no_description' WHEN d.text_id IS NULL THEN 'pending'
            ELSE 'copied' END AS status,
       d.text_id AS donor_id, d.embedding
FROM stored s LEFT JOIN donors d ON d.description = s.description WHERE s.model IS DISTINCT FROM 'emb-v2'"""

ORPHAN_VECTORS = """
SELECT result_id, text_id, model, embedded_at
FROM staged_vectors ANTI JOIN object_texts USING (text_id) WHERE text_id IS NOT NULL"""

DUPLICATE_VECTOR_KEYS = """
SELECT text_id, count(*) - count(result_id) AS n_stored, count(result_id) AS n_staged, count(DISTINCT model) AS n_models
FROM (FROM text_vectors UNION ALL BY NAME FROM staged_vectors)
GROUP BY text_id HAVING count(*) > 1 OR text_id IS NULL"""

DUPLICATE_KEYS = f"""
SELECT {TABLE}, column_name, count(*) AS n_rows FROM object_texts WHERE obj_type = 'column'
GROUP BY ALL HAVING n_rows > 1 OR (catalog || namespace || table_name || column_name) IS NULL"""

REINGESTED_OBJECTS = f"""
SELECT {OBJECT_KEY_COLUMNS}, count(*) AS n_texts, min(text_id) AS first_text_id, max(text_id) AS last_text_id,
       count(DISTINCT (data_type, description)) AS n_versions
FROM object_texts WHERE table_name IS NOT NULL GROUP BY ALL HAVING n_texts > 1"""

SYNONYM_COLUMN_GROUPS = f"""
WITH RECURSIVE members AS MATERIALIZED (
    SELECT *, min(text_id) OVER (PARTITION BY catalog, namespace, embedding) AS point FROM ({CREATE_SEARCH_STORE})
    WHERE obj_type = 'column' AND catalog IS NOT NULL AND namespace IS NOT NULL AND model = 'emb-v2' AND {is_non_zero()}),
points AS (FROM members WHERE text_id = point),
links AS MATERIALIZED (
    SELECT q.point, v.point AS other FROM points q JOIN points v USING (catalog, namespace) WHERE {cosine()} <= 0.1),
reach AS (
    SELECT point, point AS origin FROM points
    UNION SELECT l.other, r.origin FROM reach r JOIN links l USING (point) WHERE r.origin < l.other)
SELECT text_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(DISTINCT column_name) OVER (PARTITION BY group_id) AS n_names
FROM members JOIN (SELECT point, min(origin) AS group_id FROM reach GROUP BY ALL) USING (point)"""
