SELECT msg_partition, msg_offset, texts['username'] AS username, texts['email'] AS email,
       msg_timestamp AS created_at,
       msg_timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00Z' AS resumed
FROM parsed_messages
WHERE source_table = 'user_messages'
