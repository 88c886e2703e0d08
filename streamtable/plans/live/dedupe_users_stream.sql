SELECT msg_partition, msg_offset,
       if(kinds['id'] = 'VARCHAR', nullif(texts['id'], ''), NULL) AS record_id, msg_timestamp
FROM parsed_messages
WHERE source_table = 'user_messages'
QUALIFY record_id IS NULL OR (msg_timestamp - lag(msg_timestamp) OVER (
    PARTITION BY record_id ORDER BY msg_timestamp, msg_partition, msg_offset
) <= INTERVAL 10 MINUTE) IS NOT TRUE
