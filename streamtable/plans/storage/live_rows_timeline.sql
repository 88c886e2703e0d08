WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-13 00:00:00Z',
                                  TIMESTAMPTZ '2024-02-28 06:00:00Z', INTERVAL 1 HOUR)) AS as_of
), writes AS (
    SELECT written_at,
           dense_rank() OVER (ORDER BY year, month, day, created_at, msg_partition, msg_offset)
               AS key
    FROM user_writes
)
SELECT as_of,
       count(DISTINCT key) FILTER (epoch_us(as_of) - epoch_us(written_at) < 86400e6) AS n_live,
       count(DISTINCT key) - n_live AS n_expired
FROM hours LEFT JOIN writes ON written_at <= as_of
GROUP BY as_of
