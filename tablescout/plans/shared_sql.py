"""Shared expressions and common table expressions used to build the DuckDB reference SQL.

They use brute force, comparing every question with every vector, and share no code with
the operators that they verify.
"""

ITEM_COLUMNS = "obj_type, catalog, namespace, table_name, column_name, data_type, description, source_ref"
OBJECT_KEY_COLUMNS = "obj_type, catalog, namespace, table_name, column_name"
TABLE = "catalog, namespace, table_name"
SNAPSHOT_KEY_COLUMNS = "catalog, crawl_date, namespace, table_name"


def strip_whitespace(column: str, strip_separators: bool = False) -> str:
    """Return SQL that trims leading and trailing whitespace and converts null to an empty string."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}" + (
        r"\x1c-\x1f]" if strip_separators else "]"
    )
    return f"regexp_replace(coalesce({column}, ''), '^{whitespace_pattern}+|{whitespace_pattern}+$', '', 'g')"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters A to Z."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def tokens(text: str) -> str:
    """Return SQL that splits ``text`` into lowercase alphanumeric tokens."""
    return rf"regexp_extract_all(lower(replace({text}, 'İ', 'i')), '[\p{{L}}\p{{N}}]+')"


def with_hash_embedding(source: str, text: str, dims: int = 64) -> str:
    """Return SQL that adds the hashing model's ``embedding`` of ``text`` to each row of ``source``."""
    return f"""
    SELECT * EXCLUDE (buckets, counts, norm), [(n / greatest(norm, 1))::FLOAT FOR n IN counts] AS embedding
    FROM (SELECT *, sqrt(list_dot_product(counts, counts)) AS norm
    FROM (SELECT *, [len(list_filter(buckets, lambda b: b = i))::DOUBLE FOR i IN range({dims})] AS counts
    FROM (SELECT *, [('0x' || md5(t)[:8])::BIGINT % {dims} FOR t IN {tokens(text)}] AS buckets FROM {source})))"""


def json_member(document: str, key: str) -> str:
    """Return SQL that extracts ``key`` from a JSON object, taking the last value if the key is duplicated."""
    return f"list_reverse(json_extract({document}, '$.*'))[list_position(list_reverse(json_keys({document})), '{key}')]"


def json_string(value: str) -> str:
    """Return SQL that decodes a JSON string, yielding null for any other JSON type."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def is_non_zero(vector: str = "embedding") -> str:
    """Return a SQL predicate that is true if the vector has a non-zero element."""
    return f"len(list_filter({vector}, lambda x: x <> 0)) > 0"


def euclidean(left: str = "q.embedding", right: str = "v.embedding") -> str:
    """Return SQL for the Euclidean distance in double precision."""
    return f"list_distance({left}::DOUBLE[], {right}::DOUBLE[])"


def cosine(left: str = "q.embedding", right: str = "v.embedding") -> str:
    """Return SQL for the cosine distance (1 - cosine similarity), rounded to six decimal places."""
    return f"round(1 - list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[]), 6)"


def hits(
    questions: str, vectors: str, top_k: str | int, distance: str = euclidean()
) -> str:
    """Return SQL that selects (question_id, rank, text_id, distance) for each question's ``top_k`` nearest vectors."""
    return f"""
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, text_id)::INT AS rank,
           text_id, distance
    FROM (SELECT q.question_id, {top_k} AS wanted, v.text_id, {distance} AS distance FROM {questions} q, {vectors} v)
    QUALIFY rank <= wanted"""


def declared_columns(describe_rows: str) -> str:
    """Return SQL that selects a table's trimmed plain DESCRIBE rows before the first blank row or section header."""
    return f"""
    SELECT DISTINCT {SNAPSHOT_KEY_COLUMNS}, row_seq, {strip_whitespace("col_name")} AS col_name,
           {strip_whitespace("data_type")} AS data_type, {strip_whitespace("comment")} AS comment
    FROM (SELECT * FROM {describe_rows} WHERE command = 'describe'
          QUALIFY NOT bool_or(coalesce(col_name, '') = '' OR starts_with(col_name, '# '))
                      OVER (PARTITION BY {SNAPSHOT_KEY_COLUMNS} ORDER BY row_seq))"""


def select_items(describe_rows: str, comments: str, columns: str) -> str:
    """Return SQL that builds table and column items, excluding tables that failed in ``describe_rows``."""
    return f"""
    SELECT * FROM ({select_table_items(comments)} UNION ALL {select_column_items(columns)})
    SEMI JOIN (SELECT {SNAPSHOT_KEY_COLUMNS} FROM {describe_rows} GROUP BY ALL HAVING {IS_READY}) USING ({SNAPSHOT_KEY_COLUMNS})"""


def select_table_items(comments: str) -> str:
    """Return SQL that builds one item per table comment."""
    return f"""
    SELECT crawl_date, 0 AS row_seq, 'table' AS obj_type, {TABLE}, NULL::VARCHAR AS column_name,
           NULL::VARCHAR AS data_type, namespace || '.' || table_name || ': ' || table_comment AS description,
           'describe_extended' AS source_ref
    FROM ({comments})"""


def select_column_items(columns: str) -> str:
    """Return SQL that builds one item per trimmed column row."""
    return f"""
    SELECT crawl_date, row_seq, 'column' AS obj_type, {TABLE}, col_name AS column_name, data_type,
           if(comment = '', col_name || ' sütunu, tipi: ' || data_type, comment) AS description,
           'describe' AS source_ref
    FROM ({columns})"""


def select_references(hits_query: str, texts: str = "object_texts") -> str:
    """Return SQL that enriches hits with their item fields, position, fully qualified name and context line."""
    return f"""
    SELECT question_id,
           row_number() OVER (PARTITION BY question_id ORDER BY obj_type <> 'table', rank)::INT AS position,
           rank, text_id, {OBJECT_KEY_COLUMNS}, data_type, description, {FQ_NAME} AS fq_name, {CONTEXT_LINE} AS line
    FROM ({hits_query}) JOIN {texts} USING (text_id)"""


def select_answers(questions: str, hits_query: str, texts: str = "object_texts") -> str:
    """Return SQL that adds reference ids, context and an answer (the first context line) to each question."""
    return f"""
    SELECT *, coalesce(nullif(split_part(context, chr(10), 1), ''), 'no match') AS answer
    FROM (SELECT q.*, coalesce(ids, []) AS reference_ids, coalesce(lines, '') AS context
          FROM {questions} q
          LEFT JOIN (SELECT question_id, list(text_id ORDER BY position) AS ids,
                            string_agg(line, chr(10) ORDER BY position) AS lines
                     FROM ({select_references(hits_query, texts)}) GROUP BY ALL) USING (question_id))"""


IS_READY = "count(error) = 0 AND bool_or(command = 'describe') AND bool_or(command = 'describe_extended')"

LATEST_CRAWL = "(SELECT * FROM describe_rows QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY catalog))"

JSON_OBJECT_BODY = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"

FQ_NAME = """coalesce(catalog, 'None') || '.' || coalesce(namespace, 'None') || '.' || coalesce(table_name, 'None')
    || if(obj_type = 'table', '', '.' || coalesce(column_name, 'None'))"""

CONTEXT_LINE = f"""if(obj_type = 'table', '- TABLE: ', '- COLUMN: ') || {FQ_NAME}
    || if(data_type <> '', ' (' || data_type || ')', '') || ' — ' || coalesce(description, 'None')"""

LOGGED_QUESTIONS = "(SELECT DISTINCT request_id AS question_id, * FROM ask_requests WHERE embedding IS NOT NULL)"

NON_ZERO_VECTORS = f"(SELECT * FROM text_vectors WHERE {is_non_zero()})"

NON_ZERO_QUESTIONS = f"(SELECT * FROM saved_questions WHERE {is_non_zero()})"
