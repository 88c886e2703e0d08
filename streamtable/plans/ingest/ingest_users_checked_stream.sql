WITH typed AS (
    SELECT *, [coalesce(kinds[name], 'NULL') FOR name IN [
        'first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username',
        'registered_date', 'phone', 'picture']] AS required
    FROM parsed_messages
    WHERE source_table = 'user_messages'
), labelled AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN list_contains(required, 'NULL') THEN 'incomplete'
        WHEN list_distinct(required) <> ['VARCHAR'] THEN 'wrong_type'
        WHEN texts['email'] NOT LIKE '_%@%_' OR texts['email'] LIKE '%@%@%'
            OR NOT regexp_full_match(texts['post_code'], '[0-9]{5}') THEN 'bad_format'
        ELSE 'accepted' END AS status
    FROM typed
)
SELECT msg_partition, msg_offset, status,
       if(status = 'accepted', texts['email'], NULL) AS email,
       if(status = 'accepted', texts['post_code'], NULL) AS post_code,
       if(status = 'accepted', p.region_name, NULL) AS region_name,
       if(status = 'accepted', NULL, coalesce(octet_length(msg_value), 0)) AS raw_bytes
FROM labelled LEFT JOIN post_codes p ON p.post_code = texts['post_code']
