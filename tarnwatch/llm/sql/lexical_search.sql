-- Every benchmark item's ten best documents by BM25 in whole numbers, from scoring all of them.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
),
terms AS (
    SELECT kind, id, term, count(*) AS tf
    FROM (
        SELECT kind, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
),
postings AS (
    SELECT id AS doc_id, term, tf,
        sum(tf) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df,
        (SELECT count(DISTINCT id) FROM terms WHERE kind = 'document') AS n_docs,
        sum(tf) OVER () AS n_terms
    FROM terms
    WHERE kind = 'document'
),
scores AS (
    SELECT item.id AS item_id, doc_id,
        sum(
            item.tf
            * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * postings.tf
                // (1000 * postings.tf + 8 * (100 - 75 + 75 * n * n_docs // n_terms)))
        )::BIGINT AS score
    FROM terms AS item
    JOIN postings USING (term)
    WHERE item.kind = 'item'
    GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
