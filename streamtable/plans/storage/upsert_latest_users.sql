SELECT year, month, day, created_at, msg_partition, msg_offset, first_name, last_name, gender,
       address, post_code, email, username, registered_date, phone, picture, written_at, n_versions
FROM current_writes
NATURAL JOIN (
    SELECT year, month, day, created_at, msg_partition, msg_offset,
           count(DISTINCT written_at) AS n_versions
    FROM user_writes
    GROUP BY ALL
)
