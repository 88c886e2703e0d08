-- The last write of each key of the user table.
SELECT *
FROM user_writes
QUALIFY row_number() OVER (
    PARTITION BY year, month, day, created_at, msg_partition, msg_offset ORDER BY written_at DESC
) = 1
