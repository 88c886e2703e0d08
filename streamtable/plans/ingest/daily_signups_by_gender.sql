SELECT strftime(msg_timestamp, '%Y') AS year,
       strftime(msg_timestamp, '%m') AS month,
       strftime(msg_timestamp, '%d') AS day,
       texts['gender'] AS gender,
       count(*) AS n_users
FROM parsed_messages
WHERE source_table = 'user_messages'
GROUP BY ALL
