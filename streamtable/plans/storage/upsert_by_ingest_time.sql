SELECT year, month, day, created_at, msg_partition, msg_offset, username, email, written_at,
       count(DISTINCT (msg_partition, msg_offset)) OVER batch - 1 AS n_overwritten
FROM user_writes
WINDOW batch AS (PARTITION BY year, month, day, created_at)
QUALIFY row_number() OVER (batch ORDER BY written_at DESC, msg_partition DESC, msg_offset DESC) = 1
