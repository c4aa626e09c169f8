"""The results of some corpus queries in plain DuckDB SQL; the tests compare the two."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS (
    SELECT kind, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM words
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY kind, id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), windows AS (
    SELECT id AS item_id, run FROM ahead WHERE kind = 'item' AND len(run) = least(n, 10)
), runs AS (
    SELECT id, place, run[1:size] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS size FROM windows) ON size <= len(run)
    WHERE kind = 'document'
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS place
    FROM runs JOIN windows USING (run)
), sums AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       sums.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN sums USING (id) WHERE kind = 'document'
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), marked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked
"""
