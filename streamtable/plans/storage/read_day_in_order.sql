SELECT row_number() OVER (ORDER BY created_at, msg_partition, msg_offset) AS row_no,
       created_at, msg_partition, msg_offset, first_name, last_name, gender, address, post_code,
       email, username, registered_date, phone, picture
FROM current_writes
WHERE year = '2024' AND month = '02' AND day = '21'
