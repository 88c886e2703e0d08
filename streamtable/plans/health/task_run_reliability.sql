WITH attempts AS (
    SELECT *, row_number() OVER (run ORDER BY try_number DESC) = 1 AS is_last,
           count(*) OVER run AS n_attempts,
           if(ended_at >= started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6, NULL)
               AS seconds
    FROM task_runs
    WINDOW run AS (PARTITION BY workflow, scheduled_at)
)
SELECT workflow, scheduled_at::DATE AS run_date, count(*) FILTER (is_last) AS n_runs,
       count(*) FILTER (is_last AND run_state = 'success') AS n_success,
       count(*) FILTER (is_last AND run_state = 'failed') AS n_failed,
       count(*) FILTER (is_last AND n_attempts > 1) AS n_retried,
       n_failed / nullif(n_success + n_failed, 0) AS failure_rate,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM attempts
GROUP BY workflow, run_date
