SELECT email, texts['first_name'] AS first_name, texts['last_name'] AS last_name,
       texts['address'] AS address, texts['post_code'] AS post_code, texts['phone'] AS phone,
       msg_timestamp AS updated_at, min(msg_timestamp) OVER person AS first_seen_at,
       count(*) OVER person AS n_messages
FROM (SELECT *, lower(trim(texts['email'], ' ')) AS email FROM parsed_messages)
WHERE source_table = 'user_messages' AND kinds['email'] = 'VARCHAR' AND email <> ''
WINDOW person AS (PARTITION BY email)
QUALIFY row_number() OVER (
    person ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
