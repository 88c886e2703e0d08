WITH latencies AS (
    SELECT created_at,
           if(regexp_full_match(registered_date,
                                '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z')
                  AND registered_date >= '0001',
              epoch_us(created_at) - epoch_us(try_cast(registered_date AS TIMESTAMP)),
              NULL) / 1e6 AS seconds
    FROM user_writes
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY written_at) = 1
)
SELECT created_at::DATE AS ingest_date, count(*) AS n_rows, count(seconds) AS n_measured,
       count(*) FILTER (seconds < 30) AS n_fresh, n_fresh / nullif(n_measured, 0) AS fresh_share,
       max(seconds) AS max_latency_seconds, fresh_share >= 0.95 AS sla_met
FROM latencies
GROUP BY ingest_date
