WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source_table) AS n_objects
    FROM parsed_messages
    WHERE is_object
)
SELECT source_table, entry.key AS key_name,
       CASE WHEN entry.value = 'VARCHAR' THEN 'string'
            WHEN entry.value IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.value) END AS json_type,
       count(*) AS n_messages, count(*) / max(n_objects) AS share,
       min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM (SELECT *, unnest(map_entries(kinds)) AS entry FROM objects)
GROUP BY ALL
