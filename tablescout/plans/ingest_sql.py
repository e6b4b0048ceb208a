"""DuckDB reference SQL for the expected results of the ``ingest`` queries."""

from tablescout.plans.harvest_sql import ASSIGN_BATCHES, HARVEST_CATALOG_ITEMS
from tablescout.plans.shared_sql import (
    ITEM_COLUMNS,
    JSON_OBJECT_BODY,
    SNAPSHOT_KEY_COLUMNS,
    with_hash_embedding,
    json_string,
    json_member,
)

_FIELDS = ITEM_COLUMNS.split(", ")
_OPTIONAL_FIELDS = [
    field for field in _FIELDS if field not in ("obj_type", "description")
]

_PAYLOADS = f"""
SELECT *, CASE WHEN json_type(items) = 'ARRAY' THEN json_extract(items, '$[*]') END AS elements
FROM (SELECT *, {json_member("document", "items")} AS items
      FROM (SELECT DISTINCT payload_id, received_at, {JSON_OBJECT_BODY} AS document FROM ingest_requests))"""

_ELEMENTS = f"""
SELECT payload_id, received_at, item_seq, {", ".join(f"{json_string(f'j.{field}')} AS {field}" for field in _FIELDS)},
       CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(j.obj_type) IS DISTINCT FROM 'VARCHAR' THEN 'bad_obj_type'
            WHEN json_type(j.description) IS DISTINCT FROM 'VARCHAR' THEN 'bad_description'
            WHEN {" OR ".join(f"json_type(j.{field}) NOT IN ('VARCHAR', 'NULL')" for field in _OPTIONAL_FIELDS)}
            THEN 'bad_optional_field' END AS fault
FROM (SELECT *, {", ".join(f"{json_member('element', field)} AS {field}" for field in _FIELDS)}
      FROM (SELECT payload_id, received_at, unnest(elements) AS element,
                   generate_subscripts(elements, 1)::INT AS item_seq
            FROM ({_PAYLOADS}))) j"""

INGEST_RECEIPTS = f"""
SELECT payload_id, reject_reason IS NULL AS ok, if(reject_reason IS NULL, len(elements), 0) AS n_accepted,
       reject_reason, first_bad_item
FROM (SELECT *, CASE WHEN document IS NULL THEN 'not_object' WHEN elements IS NULL THEN 'no_items'
                     WHEN first_bad_item IS NOT NULL THEN 'bad_item' END AS reject_reason
      FROM ({_PAYLOADS})
      LEFT JOIN (SELECT payload_id, min(item_seq) AS first_bad_item
                 FROM ({_ELEMENTS}) WHERE fault IS NOT NULL GROUP BY ALL) USING (payload_id))"""

VALIDATE_PAYLOAD_ITEMS = f"""
SELECT payload_id, item_seq, {ITEM_COLUMNS},
       coalesce(fault, if(count(fault) OVER (PARTITION BY payload_id) > 0, 'bad_sibling', NULL)) AS reject_reason
FROM ({_ELEMENTS})"""

ACCEPTED_ITEMS = f"SELECT * EXCLUDE fault FROM ({_ELEMENTS}) QUALIFY count(fault) OVER (PARTITION BY payload_id) = 0"

INGEST_PAYLOADS = f"""
SELECT payload_id, item_seq, row_number() OVER (ORDER BY received_at, payload_id, item_seq) AS text_id, {ITEM_COLUMNS},
       'hash-64' AS model, 64 AS dims, embedding
FROM ({with_hash_embedding(f"({ACCEPTED_ITEMS})", "description")})"""

INGEST_PAYLOAD_FILES = f"""
SELECT row_number() OVER (ORDER BY crawl_date, catalog, batch_no, item_seq) AS text_id, *
FROM (SELECT crawl_date, batch_no,
             row_number() OVER (PARTITION BY catalog, crawl_date, batch_no
                                ORDER BY namespace, table_name, row_seq)::INT AS item_seq,
             {ITEM_COLUMNS}, 'hash-64' AS model, 64 AS dims, embedding
      FROM ({with_hash_embedding(f"({HARVEST_CATALOG_ITEMS})", "description")})
      JOIN ({ASSIGN_BATCHES}) USING ({SNAPSHOT_KEY_COLUMNS}, row_seq))"""

INGEST_WITH_ROLLBACK = f"""
SELECT payload_id, CASE WHEN NOT ok THEN 'rejected' WHEN fails THEN 'rolled_back' ELSE 'stored' END AS status,
       if(status = 'stored', n_accepted, 0) AS n_texts, if(status = 'stored', n_accepted, 0) AS n_vectors
FROM ({INGEST_RECEIPTS})
LEFT JOIN (SELECT payload_id, bool_or(length(description) NOT BETWEEN 1 AND 8000) AS fails
           FROM ({ACCEPTED_ITEMS}) GROUP BY ALL) USING (payload_id)"""

EMBED_DESCRIPTIONS = f"""
SELECT text_id, 'hash-64' AS model, 64 AS dims, embedding
FROM ({with_hash_embedding("(FROM object_texts WHERE description IS NOT NULL)", "description")})"""
