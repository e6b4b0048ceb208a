"""Naive DuckDB SQL reference implementations for a subset of ``queries``."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, start, md5_number(data[start + 1:start + 400]) AS content
    FROM (SELECT *, unnest(range(n_bytes - 399)) AS start FROM texts)),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
edges AS (
    SELECT doc_id, start, coalesce(start - lag(start) OVER along > 400, true) AS opens,
           coalesce(lead(start) OVER along - start > 400, true) AS closes
    FROM repeated WINDOW along AS (PARTITION BY doc_id ORDER BY start)),
runs AS (
    SELECT doc_id, list(start ORDER BY start) FILTER (opens) AS starts,
           list(start + 400 ORDER BY start) FILTER (closes) AS ends
    FROM edges GROUP BY ALL),
cut AS (
    SELECT *, unhex(array_to_string([hex(data[gap[1] + 1:gap[2]])
                                     FOR gap IN list_zip(list_concat([0], ends), list_concat(starts, [n_bytes]))], ''))
              AS kept
    FROM texts LEFT JOIN runs USING (doc_id)),
passages AS (
    SELECT doc_id, start, md5_number(array_to_string(words[start + 1:start + 51], ' ')) AS content
    FROM (SELECT *, unnest(range(len(words) - 50)) AS start FROM (SELECT doc_id, {_WORDS} AS words FROM documents))),
gains AS (
    SELECT doc_id, least(start - lag(start) OVER (PARTITION BY doc_id ORDER BY start), 51) AS n_words
    FROM (SELECT doc_id, start FROM passages QUALIFY count(*) OVER (PARTITION BY content) > 1))
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, coalesce(len(starts), 0) AS n_spans,
       sha256(kept) AS kept_sha256, n_removed > 0 AS has_repeats,
       (SELECT coalesce(sum(n_words), 0)::BIGINT FROM gains WHERE gains.doc_id = cut.doc_id) AS n_repeated_words
FROM cut"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))])
                   AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS class_id FROM documents
    UNION SELECT other, class_id FROM reached JOIN links USING (doc_id) WHERE class_id < other)
SELECT doc_id, min(class_id) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       min(class_id) <> doc_id AS is_duplicate
FROM reached GROUP BY doc_id"""
