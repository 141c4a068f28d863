"""Reference DuckDB SQL for validating corpus query results on small tables."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 1, 2)), lambda i: array_to_string(w[i:i + 2], ' '))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON r.other = l.doc_id
)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
"""
