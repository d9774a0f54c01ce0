WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT item_id::VARCHAR AS item, words[start:start + 9] AS passage
    FROM texts, generate_series(1, greatest(len(words) - 9, 1)) AS starts(start)
    WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, unnest(
        [{start: start, passage: words[start:start + size - 1]} FOR start IN range(1, len(words) + 1)], max_depth := 2)
    FROM texts, (SELECT DISTINCT len(passage) AS size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + len(passage))) AS place FROM runs JOIN windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
