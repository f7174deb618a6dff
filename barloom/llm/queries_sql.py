"""DuckDB reference implementations of the queries that plain SQL can express. Tests compare query results against them."""

ARCHIVED_PAYLOADS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM latest AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    IF(revisits, 'revisit', 'response') AS record_type, IF(revisits, latest, NULL) AS refers_to
FROM judged
"""

REMAINING_LINES_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_no, doc_id, coalesce(doc_id, 9223372036854775807) AS doc,
        unnest(lines) AS line, unnest(range(len(lines))) AS line_no
    FROM numbered
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc > min(doc) OVER (PARTITION BY line_key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
