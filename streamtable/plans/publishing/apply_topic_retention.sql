SELECT msg_partition, msg_offset, msg_timestamp, octet_length(msg_value) AS value_bytes
FROM user_messages
WHERE msg_timestamp + INTERVAL 48 HOUR > TIMESTAMPTZ '2024-03-04 00:00:00Z'
