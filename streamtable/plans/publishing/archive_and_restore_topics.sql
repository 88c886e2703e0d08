SELECT source_table, msg_partition, msg_offset, topic, msg_timestamp,
       md5(msg_key) AS key_md5, md5(msg_value) AS value_md5
FROM parsed_messages
