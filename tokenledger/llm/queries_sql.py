"""Brute-force reference implementations in DuckDB SQL, for the corpus queries that can be expressed in it."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest(list_transform(range(len(words) - size + 1),
                                 lambda i: array_to_string(words[i + 1:i + size], ' '))) AS passage
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i USING (passage)
    WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders JOIN unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
                ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic,
           [if(len(words) < 100, 'A', NULL),
            if(100 * list_unique(words) < 80 * len(words), 'B', NULL),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', NULL),
            if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)].list_distinct() AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, list_contains(failed, filter_order[step]) AS fails,
           list_has_any(failed, string_split(filter_order, '')[:step - 1]) AS is_gone
    FROM failures, (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE len(filter_order) = 5)
), steps AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
           count(*) FILTER (fails AND NOT is_gone) AS removed,
           count(*) FILTER (fails AND is_gone) AS redundant,
           count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
           count(*) FILTER (fails AND NOT is_gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT is_gone AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS gram
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(line_words) > 0
), judged AS (
    SELECT *, least(greatest(count(DISTINCT doc_id) OVER (PARTITION BY source) // 100, 3), 100) AS line_limit,
           count(DISTINCT doc_id) OVER (PARTITION BY source, normal) > line_limit AS is_frequent
    FROM lines
), per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (is_frequent) AS lost_lines,
           sum(if(is_frequent, len(line_words), 0))::BIGINT AS lost_words
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * lost_words <= n_words AS kept,
       coalesce(2 * lost_words > n_words, false) AS depleted,
       coalesce(lost_words, 0) AS n_removed_words, coalesce(lost_lines, 0) AS n_removed_lines
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)
"""
