SELECT email, count(DISTINCT (msg_partition, msg_offset)) AS n_messages,
       count(DISTINCT phone) AS n_phones,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM user_writes
WHERE email IS NOT NULL
GROUP BY email
