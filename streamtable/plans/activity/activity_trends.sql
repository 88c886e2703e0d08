WITH days AS (
    SELECT event_date, event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users
    FROM distinct_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, d.n_events - coalesce(p.n_events, 0) AS events_change,
       events_change / p.n_events AS change_ratio
FROM days d
LEFT JOIN days p ON p.event_date = d.event_date - 1
    AND p.event_type IS NOT DISTINCT FROM d.event_type
