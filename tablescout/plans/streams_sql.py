"""DuckDB SQL for the expected output of the ``streams`` queries once all input has been processed."""

from tablescout.plans.ask_sql import ANSWERED_REQUESTS
from tablescout.plans.harvest_sql import CLEAN_COLUMNS, TABLE_COMMENTS
from tablescout.plans.index_sql import rank_lists_by_distance
from tablescout.plans.ingest_sql import ACCEPTED_ITEMS, INGEST_RECEIPTS
from tablescout.plans.shared_sql import (
    IS_READY,
    ITEM_COLUMNS,
    OBJECT_KEY_COLUMNS,
    SNAPSHOT_KEY_COLUMNS,
    is_non_zero,
)
from tablescout.plans.store_sql import MERGE_STAGED_VECTORS

ASK_QUESTION_STREAM = f"SELECT request_id, asked_at, question, reference_ids, answer FROM ({ANSWERED_REQUESTS})"

IVF_UPSERT_STREAM = f"""
WITH merged AS (FROM ({MERGE_STAGED_VECTORS}) WHERE {is_non_zero()})
SELECT text_id, list_id, distance, result_id
FROM {rank_lists_by_distance("merged", "text_id")} JOIN merged USING (text_id) WHERE place = 1"""

HARVEST_STREAM = f"""
SELECT {SNAPSHOT_KEY_COLUMNS}, status, if(status = 'ready', coalesce(n_columns, 0), 0) AS n_column_items,
       CASE WHEN status = 'ready' THEN table_comment END AS table_comment, last_fetched_at
FROM (SELECT {SNAPSHOT_KEY_COLUMNS}, max(fetched_at) AS last_fetched_at,
             CASE WHEN count(error) > 0 THEN 'failed' WHEN {IS_READY} THEN 'ready' ELSE 'incomplete' END AS status
      FROM describe_rows GROUP BY {SNAPSHOT_KEY_COLUMNS})
LEFT JOIN ({TABLE_COMMENTS}) USING ({SNAPSHOT_KEY_COLUMNS})
LEFT JOIN (SELECT {SNAPSHOT_KEY_COLUMNS}, count(*) AS n_columns FROM ({CLEAN_COLUMNS}) GROUP BY ALL) USING ({SNAPSHOT_KEY_COLUMNS})"""

LATEST_ITEM_STREAM = f"""
SELECT {ITEM_COLUMNS}, payload_id, item_seq, received_at, count(*) OVER (PARTITION BY {OBJECT_KEY_COLUMNS}) AS n_received
FROM ({ACCEPTED_ITEMS}) WHERE table_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {OBJECT_KEY_COLUMNS} ORDER BY received_at DESC, payload_id DESC, item_seq DESC) = 1"""

RESENT_PAYLOAD_STREAM = """
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER in_order + INTERVAL 24 HOURS AS after_pause
    FROM (SELECT DISTINCT * FROM ingest_requests WHERE body IS NOT NULL)
    WINDOW in_order AS (PARTITION BY body ORDER BY received_at, payload_id)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY body ORDER BY received_at, payload_id) AS burst
    FROM marked)
SELECT first(payload_id ORDER BY received_at, payload_id) AS first_payload_id, count(*) AS n_payloads,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM numbered GROUP BY body, burst HAVING n_payloads > 1"""

INGEST_VOLUME_STREAM = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_payloads, count(*) FILTER (NOT ok) AS n_rejected,
       sum(n_accepted)::BIGINT AS n_items, coalesce(sum(n), 0)::BIGINT AS n_chars
FROM (SELECT DISTINCT payload_id, received_at FROM ingest_requests) JOIN ({INGEST_RECEIPTS}) USING (payload_id)
LEFT JOIN (SELECT payload_id, sum(length(description)) AS n FROM ({ACCEPTED_ITEMS}) GROUP BY ALL) USING (payload_id)
GROUP BY hour_start"""
