"""DuckDB reference SQL for the queries in ``ask``."""

from tablescout.operators.context import DEFAULT_INSTRUCTIONS
from tablescout.plans.harvest_sql import NUMBERED_LATEST_ITEMS
from tablescout.plans.ingest_sql import INGEST_PAYLOADS
from tablescout.plans.shared_sql import (
    FQ_NAME,
    JSON_OBJECT_BODY,
    CONTEXT_LINE,
    LOGGED_QUESTIONS,
    select_answers,
    euclidean,
    with_hash_embedding,
    hits,
    json_string,
    json_member,
    select_references,
    tokens,
)

PARSED_REQUESTS = f"""
SELECT request_id, asked_at, document, {json_string(json_member("document", "question"))} AS question,
       if(list_contains(json_keys(document), 'top_k'),
          json_extract_string({json_member("document", "top_k")}, '$'), '12') AS digits
FROM (SELECT DISTINCT request_id, asked_at, {JSON_OBJECT_BODY} AS document FROM ask_requests)"""

VALIDATE_QUESTIONS = f"""
SELECT request_id, CASE WHEN reject_reason IS NULL THEN question END AS question,
       CASE WHEN reject_reason IS NULL THEN try_cast(digits AS INT) END AS top_k, reject_reason
FROM (SELECT *, CASE WHEN document IS NULL THEN 'not_object' WHEN question IS NULL THEN 'bad_question'
                     WHEN NOT regexp_full_match(coalesce(digits, ''), '[0-9]{{1,9}}') THEN 'bad_top_k'
                END AS reject_reason
      FROM ({PARSED_REQUESTS}))"""

TABLE_INTENT = f"""
SELECT request_id, question, regexp_matches(lower(question), 'cədvəl|cedvel|table') AS prefer_tables
FROM ({PARSED_REQUESTS}) WHERE question IS NOT NULL"""

REPEATED_QUESTIONS = f"""
SELECT wording, count(*) AS n_requests, count(DISTINCT question) AS n_spellings, min(asked_at) AS first_asked_at,
       max(asked_at) AS last_asked_at, first(question ORDER BY n DESC, question) AS example
FROM (SELECT *, array_to_string({tokens("question")}, ' ') AS wording, count(*) OVER (PARTITION BY question) AS n
      FROM ({PARSED_REQUESTS}))
WHERE wording <> '' GROUP BY ALL HAVING n_requests > 1"""

RENDER_HITS = (
    f"SELECT text_id, {FQ_NAME} AS fq_name, {CONTEXT_LINE} AS line FROM object_texts"
)

_SAVED_HITS = hits("saved_questions", "text_vectors", "coalesce(top_k, 12)")
_SAVED_ANSWERS = select_answers("saved_questions", _SAVED_HITS)

RANKED_REFERENCES = select_references(_SAVED_HITS)

ASSEMBLE_CONTEXT = (
    f"SELECT question_id, question, reference_ids, context FROM ({_SAVED_ANSWERS})"
)

GENERATE_ANSWERS = f"SELECT question_id, question, answer FROM ({_SAVED_ANSWERS})"

EXPORT_PROMPTS = f"""
SELECT question_id, len(reference_ids)::INT AS n_references, context, '{DEFAULT_INSTRUCTIONS}' AS instructions,
       concat_ws(chr(10), 'Sual: ' || question, instructions, 'Metadata:', context, 'Cavab:') AS prompt
FROM ({_SAVED_ANSWERS})"""

_VALID_QUESTIONS = f"(SELECT *, request_id AS question_id FROM ({VALIDATE_QUESTIONS}) WHERE reject_reason IS NULL)"

ANSWERED_REQUESTS = f"""
WITH asked AS (FROM {_VALID_QUESTIONS} JOIN {LOGGED_QUESTIONS} USING (request_id, question_id))
{select_answers("asked", hits("asked", "text_vectors", "top_k"))}"""

ASK_QUESTIONS = f"SELECT request_id, question, top_k, reference_ids, context, answer FROM ({ANSWERED_REQUESTS})"

CATALOG_TO_ANSWERS = f"""
WITH asked AS MATERIALIZED ({with_hash_embedding(_VALID_QUESTIONS, "question")}),
stored AS MATERIALIZED ({with_hash_embedding(f"({NUMBERED_LATEST_ITEMS})", "description")})
SELECT request_id, question, reference_ids, context, answer
FROM ({select_answers("asked", hits("asked", "stored", "top_k", f"round({euclidean()}, 6)"), "stored")})"""

REPLAY_SERVICE_LOGS = f"""
WITH asked AS MATERIALIZED (
    FROM ({with_hash_embedding(_VALID_QUESTIONS, "question")})
    JOIN (SELECT DISTINCT request_id, asked_at FROM ask_requests) USING (request_id)),
stored AS MATERIALIZED (
    FROM ({INGEST_PAYLOADS}) JOIN (SELECT DISTINCT payload_id, received_at FROM ingest_requests) USING (payload_id))
SELECT request_id, rank,
       row_number() OVER (PARTITION BY request_id ORDER BY obj_type <> 'table', rank)::INT AS position,
       text_id, payload_id, distance
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, text_id)::INT AS rank
      FROM (SELECT request_id, top_k, text_id, payload_id, obj_type, round({euclidean()}, 6) AS distance
            FROM asked q JOIN stored v ON received_at <= asked_at)
      QUALIFY rank <= top_k)"""
