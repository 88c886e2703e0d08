WITH attempted AS (
    SELECT workflow, date_trunc('minute', scheduled_at) AS slot,
           bool_or(run_state IS NOT DISTINCT FROM 'success') AS served
    FROM task_runs
    GROUP BY ALL
), due AS (
    SELECT workflow, unnest(generate_series(min(slot), max(slot), INTERVAL 1 MINUTE)) AS slot
    FROM attempted
    GROUP BY workflow
), missed AS (
    SELECT *, epoch(slot) / 60 - row_number() OVER (PARTITION BY workflow ORDER BY slot) AS stretch
    FROM due LEFT JOIN attempted USING (workflow, slot)
    WHERE served IS NOT TRUE
)
SELECT workflow, min(slot) AS first_minute, max(slot) AS last_minute, count(*) AS n_minutes,
       count(served) AS n_attempted
FROM missed
GROUP BY workflow, stretch
