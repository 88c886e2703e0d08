SELECT grouping(year) = 1 AS is_total, year, month, day, count(*) AS n_writes,
       count(DISTINCT key) AS n_rows,
       count(DISTINCT key) FILTER (
           written_at + INTERVAL 86400 SECOND > TIMESTAMPTZ '2024-02-27 06:00:00Z') AS n_live,
       count(DISTINCT (msg_partition, msg_offset)) AS n_messages
FROM (SELECT *, (year, month, day, created_at, msg_partition, msg_offset) AS key FROM user_writes)
GROUP BY GROUPING SETS ((year, month, day), ())
