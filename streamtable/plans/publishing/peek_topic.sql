SELECT (row_number() OVER (ORDER BY msg_timestamp, msg_partition, msg_offset))::INT AS row_no,
       msg_partition, msg_offset, msg_timestamp, try(decode(msg_value)) AS value_text
FROM user_messages
QUALIFY row_no <= 5
