SELECT msg_partition, msg_offset,
       texts['first_name'] AS first_name, texts['last_name'] AS last_name,
       texts['gender'] AS gender, texts['address'] AS address, texts['post_code'] AS post_code,
       texts['email'] AS email, texts['username'] AS username,
       texts['registered_date'] AS registered_date, texts['phone'] AS phone,
       texts['picture'] AS picture,
       msg_timestamp AS created_at,
       strftime(msg_timestamp, '%Y') AS year,
       strftime(msg_timestamp, '%m') AS month,
       strftime(msg_timestamp, '%d') AS day,
       msg_timestamp + INTERVAL 86400 SECOND AS expires_at
FROM parsed_messages
WHERE source_table = 'user_messages'
