WITH readings AS (
    SELECT *, lag(reading) OVER (PARTITION BY target ORDER BY sampled_at) AS before
    FROM (SELECT DISTINCT * FROM metric_samples)
    WHERE metric = 'failure_count' AND isfinite(reading)
), rates AS (
    SELECT *, sum(CASE WHEN before IS NULL THEN 0 WHEN reading < before THEN reading
                       ELSE reading - before END)
        OVER (PARTITION BY target ORDER BY epoch_us(sampled_at) RANGE 299999999 PRECEDING) / 300
        AS rate
    FROM readings
), linked AS (
    SELECT *, lag(rate) OVER series > 0.1
        AND sampled_at - lag(sampled_at) OVER series <= INTERVAL 20 SECOND AS continues
    FROM rates
    WINDOW series AS (PARTITION BY target ORDER BY sampled_at)
), runs AS (
    SELECT *, max(sampled_at) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY target ORDER BY sampled_at) AS started_at
    FROM linked
    WHERE rate > 0.1
)
SELECT target, started_at,
       min(sampled_at) FILTER (sampled_at - started_at >= INTERVAL 300 SECOND) AS fired_at,
       max(sampled_at) AS last_at, max(rate) AS peak_rate
FROM runs
GROUP BY ALL
HAVING fired_at IS NOT NULL
