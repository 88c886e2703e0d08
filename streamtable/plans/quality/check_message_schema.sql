WITH faults AS (
    SELECT *, [name FOR name IN required IF kinds[name] IS NULL] AS missing,
           [name FOR name IN required IF kinds[name] NOT IN ('VARCHAR', 'NULL')] AS mistyped
    FROM (
        SELECT *, ['address', 'email', 'first_name', 'gender', 'last_name', 'phone', 'picture',
                   'post_code', 'registered_date', 'username'] AS required
        FROM parsed_messages
        WHERE source_table = 'user_messages'
    )
)
SELECT msg_partition, msg_offset,
       CASE WHEN NOT is_object THEN 'malformed' WHEN len(missing) > 0 THEN 'missing_field'
            WHEN len(mistyped) > 0 THEN 'wrong_type' ELSE 'ok' END AS status,
       CASE status WHEN 'missing_field' THEN array_to_string(missing, ',')
                   WHEN 'wrong_type' THEN array_to_string(mistyped, ',') END AS bad_fields
FROM faults
