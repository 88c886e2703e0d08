-- Each source message of the write log once, as last written.
SELECT *
FROM user_writes
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY written_at DESC) = 1
