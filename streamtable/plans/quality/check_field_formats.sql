SELECT msg_partition, msg_offset, field_name, bad_value
FROM stored_users UNPIVOT (bad_value FOR field_name IN (email, phone, post_code, registered_date))
WHERE NOT CASE field_name
    WHEN 'email' THEN bad_value LIKE '_%@_%.%_' AND bad_value NOT LIKE '%@%@%'
        AND NOT regexp_matches(bad_value, '[[:space:]]')
    WHEN 'phone' THEN regexp_full_match(bad_value, '\+33[0-9]{9}')
    WHEN 'post_code' THEN regexp_full_match(bad_value, '[0-9]{5}')
    ELSE regexp_full_match(bad_value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z')
        AND coalesce(try_cast(bad_value[:10] AS DATE) >= DATE '0001-01-01', false)
    END
