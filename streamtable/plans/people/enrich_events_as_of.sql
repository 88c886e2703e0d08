WITH profiles AS (
    SELECT email, written_at, post_code
    FROM user_writes
    WHERE email <> ''
    QUALIFY row_number() OVER (
        PARTITION BY email, written_at ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT event_id, e.user_id, event_time, written_at AS profile_written_at, w.post_code, region_name
FROM distinct_events e
LEFT JOIN user_accounts a ON a.user_id = e.user_id
ASOF LEFT JOIN profiles w ON w.email = a.email AND event_time >= written_at
LEFT JOIN post_codes p ON p.post_code = w.post_code
