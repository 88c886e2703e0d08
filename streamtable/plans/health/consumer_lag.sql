WITH stored AS (
    SELECT msg_partition, max(msg_offset) AS stored_offset FROM user_writes GROUP BY ALL
), labelled AS (
    SELECT *, coalesce(msg_offset > stored_offset, true) AS pending
    FROM user_messages LEFT JOIN stored USING (msg_partition)
)
SELECT msg_partition, max(msg_offset) AS end_offset, stored_offset,
       count(*) FILTER (pending) AS n_pending,
       min(msg_timestamp) FILTER (pending) AS oldest_pending_at,
       coalesce(epoch_us(TIMESTAMP '2024-03-04') - epoch_us(oldest_pending_at), 0) / 1e6
           AS lag_seconds,
       lag_seconds > 30 AS needs_scaling
FROM labelled
GROUP BY msg_partition, stored_offset
