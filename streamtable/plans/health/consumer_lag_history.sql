WITH hours AS (
    SELECT msg_partition,
           unnest(generate_series(TIMESTAMPTZ '2024-02-26 00:00:00Z',
                                  TIMESTAMPTZ '2024-03-04 00:00:00Z', INTERVAL 1 HOUR)) AS as_of
    FROM (SELECT DISTINCT msg_partition FROM user_messages)
), stored AS (
    SELECT h.msg_partition, as_of, max(msg_offset) AS stored_offset
    FROM hours h
    LEFT JOIN user_writes w ON w.msg_partition = h.msg_partition AND written_at <= as_of
    GROUP BY ALL
)
SELECT s.msg_partition, as_of, stored_offset, count(msg_offset) AS n_pending,
       coalesce(epoch_us(as_of) - epoch_us(min(msg_timestamp)), 0) / 1e6 AS lag_seconds
FROM stored s
LEFT JOIN user_messages m ON m.msg_partition = s.msg_partition AND msg_timestamp <= as_of
    AND msg_offset > coalesce(stored_offset, -9223372036854775807)
GROUP BY s.msg_partition, as_of, stored_offset
