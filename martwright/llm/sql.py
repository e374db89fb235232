"""DuckDB reference queries for testing the SQL-expressible parts of the corpus jobs' output."""

WORDS_SQL_TEMPLATE = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
TEXT = "coalesce(text, '')"
LOWERCASE_TEXT = (
    f"translate({TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# DuckDB has no CRC-32 function, so ``documents`` needs a precomputed ``held_out`` column.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({WORDS_SQL_TEMPLATE.format(LOWERCASE_TEXT)}, ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), corpus AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus GROUP BY ALL
"""

# Iterative water-filling: cap each source at three times its size and redistribute the excess.
SOURCE_TARGETS = f"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len({WORDS_SQL_TEMPLATE.format(TEXT)}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels (level) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT sum(if(weight * level > 3 * source_size, -2, 1) * source_size)
           / sum(weight) FILTER (weight * level <= 3 * source_size)
    FROM levels, sources GROUP BY level
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sources.source IS NOT DISTINCT FROM sized.source
"""

# Brute-force all-pairs comparison.
COSINE_LINK_COUNTS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND list_max(list_transform(embedding, lambda x: abs(x))) > 0
), links AS (
    SELECT a.vec_id FROM usable a JOIN usable b
    ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
)
SELECT vec_id, count(links.vec_id) AS n_links FROM embeddings LEFT JOIN links USING (vec_id)
GROUP BY vec_id
"""

JACCARD_LINK_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, {WORDS_SQL_TEMPLATE.format(f"lower({TEXT})")} AS words FROM documents WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, unnest(list_distinct(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1 : i + 5], ' ')
    ))) AS shingle
    FROM texts
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id, count(links.doc_id) AS n_links FROM documents LEFT JOIN links USING (doc_id)
GROUP BY doc_id
"""
