SELECT msg_partition, msg_offset, field_name, texts[field_name] AS sent_value, stored_value
FROM (
    FROM stored_users UNPIVOT INCLUDE NULLS (stored_value FOR field_name IN (
        first_name, last_name, gender, address, post_code, email, username, registered_date,
        phone, picture))
)
JOIN parsed_messages USING (msg_partition, msg_offset)
WHERE source_table = 'user_messages' AND texts[field_name] IS DISTINCT FROM stored_value
