WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS both_tables(is_item, id, text)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda place: {'place': place, 'run': array_to_string(words[place:place + width - 1], ' ')}
    ), recursive := true)
    FROM texts, widths WHERE NOT is_item OR width = least(len(words), 13)
), covered AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.place, found.place + found.width)) AS place
    FROM windows AS found JOIN windows AS item ON found.run = item.run AND item.is_item AND NOT found.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item_id)) AS items FROM covered GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
