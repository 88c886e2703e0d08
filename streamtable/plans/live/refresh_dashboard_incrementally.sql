WITH loaded AS (
    SELECT *, CASE WHEN created_at < TIMESTAMPTZ '2024-02-01 00:00:00Z' THEN 1
                   WHEN created_at < TIMESTAMPTZ '2024-02-26 00:00:00Z' THEN 2 ELSE 3 END AS load_no
    FROM distinct_events
    WHERE event_time IS NOT NULL
)
SELECT event_date, event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       max(max(load_no)) OVER (PARTITION BY event_date) AS refreshed_by
FROM loaded
GROUP BY event_date, event_type
