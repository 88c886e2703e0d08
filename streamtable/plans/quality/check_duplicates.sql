SELECT source_table, key_value, count(*) AS n_rows
FROM (
    SELECT 'user_events' AS source_table, event_id AS key_value FROM user_events
    UNION ALL
    SELECT 'user_accounts', email FROM user_accounts
    UNION ALL
    SELECT source_table, texts['id'] FROM parsed_messages
    WHERE source_table = 'user_messages' AND kinds['id'] = 'VARCHAR'
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
