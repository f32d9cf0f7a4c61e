-- Per document, the words that lie inside an occurrence of ten consecutive words of a benchmark item.
WITH texts AS (
    SELECT row_number() OVER () AS row_key, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT row_key, is_item, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_key ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM words
), patterns AS (
    SELECT DISTINCT id AS item_id, next AS pattern, len(next) AS width FROM ahead WHERE is_item AND len(next) = least(size, 10)
), hits AS (
    SELECT row_key, item_id, unnest(range(place, place + len(pattern))) AS place
    FROM (SELECT row_key, place, next[:width] AS pattern FROM ahead, (SELECT DISTINCT width FROM patterns) WHERE NOT is_item)
    JOIN patterns USING (pattern)
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN (
    SELECT row_key, count(DISTINCT place) AS n_hit, list(DISTINCT item_id::VARCHAR) FILTER (item_id IS NOT NULL) AS items
    FROM hits GROUP BY row_key
) USING (row_key)
WHERE NOT is_item
