WITH accounts AS (
    SELECT user_id, date_trunc('week', created_at)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM user_accounts
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
FROM accounts JOIN distinct_events USING (user_id)
WHERE event_date >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
