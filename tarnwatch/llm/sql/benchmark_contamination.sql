-- Every document's words inside ten-word windows of the benchmark, or inside its shorter items.
WITH worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), placed AS (
    SELECT id, is_item, words, width, unnest(range(1, len(words) - width + 2)) AS start
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), phrases AS (
    SELECT id, is_item, start, width,
        array_to_string(list_slice(words, start, start + width - 1), ' ') AS phrase
    FROM placed
), covered AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM phrases AS doc JOIN phrases AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM covered GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
