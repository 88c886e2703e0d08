SELECT msg_partition, msg_offset, 'kept' AS origin, username, email, phone, created_at,
       year, month, day
FROM stored_users
UNION ALL
SELECT msg_partition, msg_offset, 'inserted', texts['username'], texts['email'], texts['phone'],
       msg_timestamp, strftime(msg_timestamp, '%Y'), strftime(msg_timestamp, '%m'),
       strftime(msg_timestamp, '%d')
FROM parsed_messages ANTI JOIN user_writes USING (msg_partition, msg_offset)
WHERE source_table = 'user_messages'
