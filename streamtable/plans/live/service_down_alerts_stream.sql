WITH linked AS (
    SELECT *, lag(reading) OVER series = 0
        AND sampled_at - lag(sampled_at) OVER series <= INTERVAL 20 SECOND AS continues
    FROM (SELECT DISTINCT * FROM metric_samples WHERE metric = 'up')
    WINDOW series AS (PARTITION BY target ORDER BY sampled_at)
), runs AS (
    SELECT *, max(sampled_at) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY target ORDER BY sampled_at) AS started_at
    FROM linked
    WHERE reading = 0
), alerts AS (
    SELECT target, started_at,
           min(sampled_at) FILTER (sampled_at - started_at >= INTERVAL 60 SECOND) AS fired_at,
           max(sampled_at) AS last_at
    FROM runs
    GROUP BY ALL
)
SELECT *, (SELECT min(sampled_at) FROM linked s
           WHERE s.target = a.target AND reading = 1 AND sampled_at > last_at) AS recovered_at
FROM alerts a
WHERE fired_at IS NOT NULL
