SELECT year, month, day, created_at, msg_partition, msg_offset, username, email, phone, written_at
FROM current_writes
WHERE created_at >= TIMESTAMPTZ '2024-02-19 18:00:00Z'
  AND created_at < TIMESTAMPTZ '2024-02-21 06:00:00Z'
