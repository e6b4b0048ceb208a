"""DuckDB reference SQL for the queries in ``catalog_reports``."""

from tablescout.plans.shared_sql import (
    IS_READY,
    LATEST_CRAWL,
    SNAPSHOT_KEY_COLUMNS,
    TABLE,
    ascii_lower,
    declared_columns,
)

_CURRENT_COLUMNS = f"({declared_columns(LATEST_CRAWL)})"


def _detail_value(name: str) -> str:
    return f"arg_max_null(data_type, row_seq) FILTER (col_name = '{name}' AND row_seq > header)"


TABLE_DETAILS = rf"""
SELECT {TABLE}, table_type, provider, owner, location,
       [entry[16:] FOR entry IN string_split(regexp_replace(properties, '^\[|\]$', '', 'g'), ',')
        IF starts_with(entry, 'format-version=')][1] AS format_version,
       is_partitioned
FROM (
    SELECT {TABLE}, {_detail_value("Type")} AS table_type, {_detail_value("Provider")} AS provider, {_detail_value("Owner")} AS owner,
           {_detail_value("Location")} AS location, {_detail_value("Table Properties")} AS properties,
           bool_or(col_name IN ('# Partition Information', '# Partitioning')) AS is_partitioned
    FROM (SELECT *, min(row_seq) FILTER (col_name = '# Detailed Table Information')
                        OVER (PARTITION BY {TABLE}) AS header
          FROM {LATEST_CRAWL} WHERE command = 'describe_extended')
    WHERE header IS NOT NULL GROUP BY ALL)"""

TABLE_CRAWL_STATUS = f"""
WITH sightings AS (
    SELECT *, max(crawl_date) FILTER (ready) OVER (PARTITION BY {TABLE}) AS last_good,
           max(crawl_date) OVER (PARTITION BY catalog) AS latest
    FROM (SELECT {SNAPSHOT_KEY_COLUMNS}, {IS_READY} AS ready, min(error) AS cause FROM describe_rows GROUP BY {SNAPSHOT_KEY_COLUMNS}))
SELECT {TABLE}, min(crawl_date) AS first_seen, max(crawl_date) AS last_seen, last_good,
       count(*) FILTER (last_good IS NULL OR crawl_date > last_good) AS failed_streak,
       arg_max(cause, crawl_date) AS last_error,
       CASE WHEN last_seen < latest THEN 'dropped' WHEN failed_streak > 0 THEN 'failing' ELSE 'ok' END AS status
FROM sightings GROUP BY {TABLE}, last_good, latest"""

_COVERAGE_AGGREGATES = """count(*) AS n_tables, count(*) FILTER (commented = 0) AS n_bare_tables, sum(n)::BIGINT AS n_columns,
    sum(commented)::BIGINT AS n_commented, sum(commented) / sum(n) AS coverage"""

DOCUMENTATION_COVERAGE = f"""
WITH sizes AS (
    SELECT {TABLE}, count(*) AS n, count(nullif(comment, '')) AS commented FROM {_CURRENT_COLUMNS} GROUP BY ALL)
SELECT 'namespace' AS level, catalog, namespace, {_COVERAGE_AGGREGATES} FROM sizes GROUP BY catalog, namespace
UNION ALL SELECT 'catalog', catalog, NULL, {_COVERAGE_AGGREGATES} FROM sizes GROUP BY catalog
UNION ALL SELECT 'all', NULL, NULL, {_COVERAGE_AGGREGATES} FROM sizes HAVING count(*) > 0"""

COLUMN_TYPE_CONFLICTS = f"""
SELECT *, first(data_type) OVER (PARTITION BY column_name ORDER BY n_columns DESC, data_type) AS usual_type,
       n_columns / sum(n_columns) OVER (PARTITION BY column_name) AS share
FROM (SELECT {ascii_lower("col_name")} AS column_name, data_type, count(*) AS n_columns,
             count(DISTINCT (catalog, namespace)) AS n_namespaces
      FROM {_CURRENT_COLUMNS} WHERE data_type <> '' GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY column_name) > 1"""

SUGGEST_MISSING_COMMENTS = f"""
WITH declared AS {_CURRENT_COLUMNS},
bare AS (SELECT DISTINCT catalog, namespace, col_name, data_type FROM declared WHERE comment = ''),
donors AS (
    SELECT b.*, d.comment AS suggestion, d.catalog = b.catalog AND d.namespace = b.namespace AS is_own
    FROM bare b JOIN declared d ON d.col_name = b.col_name AND d.data_type = b.data_type AND d.comment <> ''
    QUALIFY is_own = bool_or(is_own) OVER (PARTITION BY b.catalog, b.namespace, b.col_name, b.data_type)),
best AS (
    FROM (SELECT *, count(*) AS n FROM donors GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY catalog, namespace, col_name, data_type ORDER BY n DESC, suggestion) = 1)
SELECT {TABLE}, row_seq, col_name AS column_name,
       CASE WHEN is_own THEN 'namespace' WHEN NOT is_own THEN 'all' END AS scope, suggestion, coalesce(n, 0) AS support
FROM declared LEFT JOIN best USING (catalog, namespace, col_name, data_type) WHERE comment = ''"""

# For each table, the cross product of every column it ever had and every crawl in which it has columns.
_COLUMN_GRID = f"""
WITH states AS (
    FROM ({declared_columns("describe_rows")})
    QUALIFY row_number() OVER (PARTITION BY {SNAPSHOT_KEY_COLUMNS}, col_name ORDER BY row_seq) = 1)
SELECT {TABLE}, crawl_date, col_name AS column_name, lag(crawl_date) OVER by_date AS previous_date,
       lag(data_type) OVER by_date AS old_type, data_type AS new_type,
       lag(comment) OVER by_date AS old_comment, comment AS new_comment
FROM (SELECT DISTINCT {SNAPSHOT_KEY_COLUMNS} FROM states)
JOIN (SELECT DISTINCT {TABLE}, col_name FROM states) USING ({TABLE})
LEFT JOIN states USING ({SNAPSHOT_KEY_COLUMNS}, col_name)
WINDOW by_date AS (PARTITION BY {TABLE}, col_name ORDER BY crawl_date)"""

_CHANGES = f"FROM ({_COLUMN_GRID}) WHERE old_type IS DISTINCT FROM new_type OR old_comment IS DISTINCT FROM new_comment"

SCHEMA_DRIFT = f"""
SELECT {TABLE}, crawl_date, column_name, previous_date,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
            WHEN old_type <> new_type THEN 'type_changed' ELSE 'comment_changed' END AS change,
       old_type, new_type, old_comment, new_comment
FROM ({_CHANGES}) WHERE previous_date IS NOT NULL"""

COLUMN_HISTORY = f"""
SELECT {TABLE}, column_name, (count(new_type) OVER by_date)::INT AS version, new_type AS data_type,
       new_comment AS comment, crawl_date AS valid_from, lead(crawl_date) OVER by_date AS valid_to
FROM ({_CHANGES}) WINDOW by_date AS (PARTITION BY {TABLE}, column_name ORDER BY crawl_date)
QUALIFY new_type IS NOT NULL"""

_HINTS = rf"""
SELECT DISTINCT {TABLE}, row_seq, col_name,
       lower(split_part(hint, '.', 1)) AS target_table, lower(split_part(hint, '.', 2)) AS target_column
FROM (SELECT *, unnest(regexp_extract_all(comment, '\((\w+\.\w+)\)', 1)) AS hint
      FROM {LATEST_CRAWL} WHERE command = 'describe')"""

KEY_HINT_LINKS = f"""
SELECT h.*,
       CASE WHEN count(t.table_name) = 0 THEN 'no_table'
            WHEN bool_or(t.command = 'describe' AND {ascii_lower("t.col_name")} = h.target_column) THEN 'resolved'
            WHEN NOT bool_or(t.command = 'describe' AND t.error IS NULL) THEN 'unreadable'
            ELSE 'no_column' END AS status
FROM ({_HINTS}) h LEFT JOIN {LATEST_CRAWL} t
  ON t.catalog = h.catalog AND t.namespace = h.namespace AND {ascii_lower("t.table_name")} = h.target_table
GROUP BY ALL"""

_TABLES_AND_LINKS = f"""
listed AS MATERIALIZED (SELECT DISTINCT {TABLE} FROM {LATEST_CRAWL}),
links AS MATERIALIZED (
    SELECT DISTINCT h.catalog, h.namespace, h.table_name, h.target_table, t.table_name AS other
    FROM ({_HINTS}) h LEFT JOIN listed t
      ON t.catalog = h.catalog AND t.namespace = h.namespace AND {ascii_lower("t.table_name")} = h.target_table)"""

JOINABLE_TABLE_GROUPS = f"""
WITH RECURSIVE {_TABLES_AND_LINKS},
edges AS (
    SELECT {TABLE}, other FROM links WHERE other <> table_name
    UNION SELECT catalog, namespace, other, table_name FROM links WHERE other <> table_name),
reach AS (
    SELECT {TABLE}, table_name AS other FROM listed
    UNION
    SELECT r.catalog, r.namespace, r.table_name, e.other
    FROM reach r JOIN edges e ON e.catalog = r.catalog AND e.namespace = r.namespace AND e.table_name = r.other)
SELECT {TABLE}, min(other) AS group_name, count(*) AS group_size, count(direct) AS n_neighbours
FROM reach LEFT JOIN (SELECT *, true AS direct FROM edges) USING ({TABLE}, other) GROUP BY ALL"""

MISSING_TABLE_IMPACT = f"""
WITH RECURSIVE {_TABLES_AND_LINKS},
chains({TABLE}, depth, missing_table) USING KEY ({TABLE}) AS (
    SELECT {TABLE}, 1, min(target_table) FROM links WHERE other IS NULL GROUP BY {TABLE}
    UNION ALL
    SELECT l.catalog, l.namespace, l.table_name, min(c.depth) + 1, min(c.missing_table)
    FROM chains c JOIN links l ON l.catalog = c.catalog AND l.namespace = c.namespace AND l.other = c.table_name
    ANTI JOIN recurring.chains r ON r.catalog = l.catalog AND r.namespace = l.namespace AND r.table_name = l.table_name
    GROUP BY l.catalog, l.namespace, l.table_name)
FROM chains"""
