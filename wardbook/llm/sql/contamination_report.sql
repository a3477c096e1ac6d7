WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark
    )
), ngrams AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        generate_series(1, greatest(len(words) - 9, 1)), lambda place: array_to_string(words[place:place + 9], ' ')
    )) AS ngram
    FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS start, unnest(list_transform(
        generate_series(1, len(words) - size + 1), lambda place: array_to_string(words[place:place + size - 1], ' ')
    )) AS ngram
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM ngrams)) AS size FROM texts WHERE NOT is_item)
), hits AS (
    SELECT doc_id, list_unique(flatten(list(range(start, start + size))))::BIGINT AS n_hit,
        list_sort(list_distinct(list(item_id))) AS items
    FROM windows JOIN ngrams USING (ngram) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
