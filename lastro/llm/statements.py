"""What two of the reports compute, stated a second time in plain DuckDB SQL. The tests compare them."""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), windows AS (
    SELECT *, CASE WHEN position + 12 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_later FROM windows
), covered AS (
    SELECT *, bool_or(is_later) OVER behind AS is_removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), products AS (
    SELECT query.vec_id AS query_id, found.vec_id, list_inner_product(query.components, found.components) AS score
    FROM vectors query JOIN vectors found ON query.vec_id <> found.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score::BIGINT AS score
FROM products
QUALIFY rank <= 5
"""
