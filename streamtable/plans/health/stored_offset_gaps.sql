WITH neighbours AS (
    SELECT msg_partition, msg_offset + 1 AS first_missing,
           lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1
               AS last_missing
    FROM user_writes
)
SELECT *, last_missing - first_missing + 1 AS n_missing,
       (SELECT count(*) FROM user_messages m WHERE m.msg_partition = n.msg_partition
        AND m.msg_offset BETWEEN first_missing AND last_missing) AS n_replayable
FROM neighbours n
WHERE first_missing <= last_missing
