WITH stored AS (
    SELECT * FROM user_writes
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, msg_offset, created_at ORDER BY written_at DESC) = 1
)
SELECT msg_partition, msg_offset, created_at, username,
       if(row_number() OVER message > 1, 'replay', 'resend') AS cause,
       first_value(msg_partition) OVER signup AS original_partition,
       first_value(msg_offset) OVER signup AS original_offset,
       first_value(created_at) OVER signup AS original_created_at
FROM stored
WHERE username <> '' AND registered_date <> ''
WINDOW signup AS (
    PARTITION BY username, registered_date ORDER BY created_at, msg_partition, msg_offset
), message AS (
    PARTITION BY username, registered_date, msg_partition, msg_offset ORDER BY created_at
)
QUALIFY row_number() OVER signup > 1
