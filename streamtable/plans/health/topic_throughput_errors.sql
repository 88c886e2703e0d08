SELECT time_bucket(INTERVAL 5 MINUTE, msg_timestamp) AS bucket_start, count(*) AS n_messages,
       n_messages / 300 AS per_second,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS n_bytes,
       count(*) FILTER (NOT is_object) AS n_errors, n_errors / n_messages AS error_rate
FROM parsed_messages
WHERE source_table = 'user_messages'
GROUP BY bucket_start
