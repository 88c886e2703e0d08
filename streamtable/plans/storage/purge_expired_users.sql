SELECT year, month, day, created_at, msg_partition, msg_offset, first_name, last_name, gender,
       address, post_code, email, username, registered_date, phone, picture, written_at
FROM current_writes
WHERE written_at + INTERVAL 86400 SECOND > TIMESTAMPTZ '2024-02-27 06:00:00Z'
