"""DuckDB reference SQL for the queries in ``harvest``."""

from tablescout.plans.shared_sql import (
    IS_READY,
    LATEST_CRAWL,
    SNAPSHOT_KEY_COLUMNS,
    TABLE,
    select_column_items,
    declared_columns,
    select_items,
    strip_whitespace,
    select_table_items,
)

CLEAN_COLUMNS = f"""
SELECT * FROM (
    SELECT DISTINCT {SNAPSHOT_KEY_COLUMNS}, row_seq, {strip_whitespace("col_name", True)} AS col_name,
           {strip_whitespace("data_type", True)} AS data_type, {strip_whitespace("comment", True)} AS comment
    FROM describe_rows WHERE command = 'describe')
WHERE col_name <> '' AND NOT starts_with(col_name, '#')"""

TABLE_COMMENTS = f"""
SELECT {SNAPSHOT_KEY_COLUMNS}, arg_max_null(if(data_type <> '', data_type, comment), row_seq) AS table_comment
FROM describe_rows WHERE command = 'describe_extended' AND contains(col_name, 'Comment')
GROUP BY ALL HAVING table_comment <> ''"""

TABLE_ITEMS = select_table_items(TABLE_COMMENTS)

COLUMN_ITEMS = select_column_items(CLEAN_COLUMNS)

SKIPPED_TABLES = f"""
SELECT {SNAPSHOT_KEY_COLUMNS}, coalesce(min(error), 'output of a describe command is missing') AS cause
FROM describe_rows GROUP BY {SNAPSHOT_KEY_COLUMNS} HAVING NOT ({IS_READY})"""

HARVEST_CATALOG_ITEMS = select_items("describe_rows", TABLE_COMMENTS, CLEAN_COLUMNS)

NUMBERED_LATEST_ITEMS = f"""
SELECT *, row_number() OVER (ORDER BY {TABLE}, row_seq) AS text_id
FROM ({HARVEST_CATALOG_ITEMS}) SEMI JOIN {LATEST_CRAWL} USING (catalog, crawl_date)"""

ASSIGN_IDS = f"SELECT {TABLE}, row_seq, text_id FROM ({NUMBERED_LATEST_ITEMS})"

_STRICT_COMMENTS = f"""
SELECT {SNAPSHOT_KEY_COLUMNS}, arg_max_null(if(data_type <> '', data_type, comment), row_seq) AS table_comment
FROM (SELECT * FROM {LATEST_CRAWL} WHERE command = 'describe_extended'
      QUALIFY bool_or(col_name = '# Detailed Table Information') OVER (PARTITION BY {TABLE} ORDER BY row_seq))
WHERE col_name = 'Comment' GROUP BY ALL HAVING table_comment <> ''"""

_STRICT_COLUMNS = f"FROM ({declared_columns(LATEST_CRAWL)}) WHERE col_name <> '' AND NOT starts_with(col_name, '#')"

HARVEST_ITEMS_STRICT = f"SELECT * EXCLUDE crawl_date FROM ({select_items(LATEST_CRAWL, _STRICT_COMMENTS, _STRICT_COLUMNS)})"

ASSIGN_BATCHES = f"""
WITH RECURSIVE items AS MATERIALIZED ({HARVEST_CATALOG_ITEMS}),
sizes AS MATERIALIZED (
    SELECT {SNAPSHOT_KEY_COLUMNS}, count(*) AS n,
           row_number() OVER (PARTITION BY catalog, crawl_date ORDER BY namespace, table_name) AS place
    FROM items GROUP BY {SNAPSHOT_KEY_COLUMNS}),
walk AS (
    SELECT *, 1 AS batch_no, n AS filled FROM sizes WHERE place = 1
    UNION ALL
    SELECT s.*, w.batch_no + (w.filled >= 200)::INT, s.n + if(w.filled >= 200, 0, w.filled)
    FROM walk w JOIN sizes s ON s.catalog = w.catalog AND s.crawl_date = w.crawl_date AND s.place = w.place + 1)
SELECT {SNAPSHOT_KEY_COLUMNS}, row_seq, batch_no FROM items JOIN walk USING ({SNAPSHOT_KEY_COLUMNS})"""

HARVEST_TO_PAYLOAD_FILES = f"""
SELECT catalog, crawl_date, batch_no, count(DISTINCT (namespace, table_name)) AS n_tables, count(*) AS n_items,
       first(namespace || '.' || table_name ORDER BY namespace, table_name) AS first_table,
       last(namespace || '.' || table_name ORDER BY namespace, table_name) AS last_table
FROM ({ASSIGN_BATCHES}) GROUP BY ALL"""

HARVEST_RUN_SUMMARY = f"""
SELECT *, table_items + column_items AS total_items FROM (
    SELECT catalog, crawl_date, count(*) AS tables_found, count(*) FILTER (NOT ready) AS tables_failed,
           count(table_comment) FILTER (ready) AS table_items,
           coalesce(sum(n_columns) FILTER (ready), 0)::BIGINT AS column_items,
           coalesce(sum(n_fallbacks) FILTER (ready), 0)::BIGINT AS fallback_items
    FROM (SELECT {SNAPSHOT_KEY_COLUMNS}, {IS_READY} AS ready FROM describe_rows GROUP BY {SNAPSHOT_KEY_COLUMNS})
    LEFT JOIN ({TABLE_COMMENTS}) USING ({SNAPSHOT_KEY_COLUMNS})
    LEFT JOIN (SELECT {SNAPSHOT_KEY_COLUMNS}, count(*) AS n_columns, count(*) FILTER (comment = '') AS n_fallbacks
               FROM ({CLEAN_COLUMNS}) GROUP BY ALL) USING ({SNAPSHOT_KEY_COLUMNS})
    GROUP BY catalog, crawl_date)"""
