WITH fields AS (
    SELECT 'user_writes' AS source_table, unnest([
        'first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username',
        'registered_date', 'phone', 'picture']) AS field_name
    UNION ALL
    SELECT 'user_events', unnest(['user_id', 'event_type', 'event_ms', 'created_at'])
), cells AS (
    SELECT 'user_writes' AS source_table, field_name, value
    FROM user_writes UNPIVOT INCLUDE NULLS (value FOR field_name IN (
        first_name, last_name, gender, address, post_code, email, username, registered_date,
        phone, picture))
    UNION ALL
    SELECT 'user_events', field_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_events)
        UNPIVOT INCLUDE NULLS (value FOR field_name IN (user_id, event_type, event_ms, created_at))
)
SELECT source_table, field_name, count(cells.field_name) AS n_rows,
       n_rows - count(value) AS n_null,
       count(*) FILTER (trim(value, ' ') = '') AS n_blank,
       (n_rows - n_null - n_blank) / nullif(n_rows, 0) AS filled_share,
       n_null = 0 AS passed
FROM fields LEFT JOIN cells USING (source_table, field_name)
GROUP BY source_table, field_name
