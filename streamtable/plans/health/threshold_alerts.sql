WITH labelled AS (
    SELECT DISTINCT *, coalesce(NOT isnan(reading) AND CASE
        WHEN metric = 'lag_seconds' THEN reading > 30
        WHEN metric = 'queued_tasks' THEN reading >= 1000
        WHEN metric IN ('connections_pct', 'disk_pct') THEN reading > 80 END, false) AS breaches
    FROM metric_samples
), linked AS (
    SELECT *, lag(breaches) OVER series
        AND sampled_at - lag(sampled_at) OVER series <= INTERVAL 20 SECOND AS continues
    FROM labelled
    WINDOW series AS (PARTITION BY target, metric ORDER BY sampled_at)
), runs AS (
    SELECT *, max(sampled_at) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY target, metric ORDER BY sampled_at) AS started_at
    FROM linked
    WHERE breaches
)
SELECT target, metric, started_at,
       min(sampled_at) FILTER (sampled_at - started_at >= INTERVAL 300 SECOND) AS fired_at,
       max(sampled_at) AS last_at, max(reading) AS peak
FROM runs
GROUP BY ALL
HAVING fired_at IS NOT NULL
