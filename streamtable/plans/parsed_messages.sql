-- The messages of both topics. `texts` and `kinds` map each top-level key of the JSON object to
-- its text and its JSON type; of a repeated key the last counts.
WITH messages AS (
    SELECT 'user_messages' AS source_table, *, try(decode(msg_value)) AS text FROM user_messages
    UNION ALL BY NAME
    SELECT 'profile_messages' AS source_table, *, try(decode(msg_value)) AS text
    FROM profile_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM messages
), keyed AS (
    SELECT *, json_keys(object) AS names FROM objects
), placed AS (
    SELECT *, [i FOR i IN range(1, len(names) + 1) IF NOT list_contains(names[i + 1:], names[i])]
        AS places
    FROM keyed
)
SELECT * EXCLUDE (text, object, names, places),
       object IS NOT NULL AS is_object,
       map(list_select(names, places), list_select(json_extract_string(object, '$.*'), places))
           AS texts,
       map(list_select(names, places), list_select(json_type(object, '$.*'), places)) AS kinds
FROM placed
