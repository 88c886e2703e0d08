SELECT source_table, msg_partition, msg_offset,
       texts['first_name'] AS first_name, texts['last_name'] AS last_name,
       texts['gender'] AS gender, texts['email'] AS email, texts['phone'] AS phone,
       texts['address'] AS address,
       coalesce(texts['post_code'], texts['postcode']) AS post_code,
       texts['username'] AS username, texts['nationality'] AS nationality,
       msg_timestamp AS created_at
FROM parsed_messages
WHERE is_object
