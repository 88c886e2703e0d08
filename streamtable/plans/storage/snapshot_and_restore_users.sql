WITH nights AS (
    SELECT DISTINCT date_trunc('day', written_at) + to_days(unnest([0, 1])) AS midnight
    FROM user_writes
)
SELECT midnight::DATE AS snapshot_date, year, month, day, created_at, msg_partition, msg_offset,
       first_name, last_name, gender, address, post_code, email, username, registered_date, phone,
       picture, written_at
FROM nights JOIN user_writes ON written_at <= midnight
QUALIFY row_number() OVER (
    PARTITION BY midnight, year, month, day, created_at, msg_partition, msg_offset
    ORDER BY written_at DESC
) = 1 AND written_at + INTERVAL 86400 SECOND > midnight
