WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM worded
    WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT row_no, unnest(generate_series(1, len(words))) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words))]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word_no
    FROM phrases JOIN windows USING (phrase)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word_no) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word_no) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, len(words)
