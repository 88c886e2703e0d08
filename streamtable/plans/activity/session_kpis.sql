WITH marked AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS silence
    FROM distinct_events
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800000)
        OVER (PARTITION BY user_id ORDER BY event_ms) AS session_no
    FROM marked
), sessions AS (
    SELECT min(event_date) AS session_date,
           first(event_data['device'] ORDER BY event_ms, event_id) AS device,
           count(*) AS n_events, count(*) FILTER (event_type = 'purchase') AS n_purchases,
           (max(event_ms) - min(event_ms)) / 1000 AS seconds
    FROM numbered
    GROUP BY user_id, session_no
)
SELECT session_date, device, count(*) AS n_sessions, avg((n_events = 1)::INT) AS bounce_rate,
       avg((n_purchases > 0)::INT) AS conversion_rate, avg(n_events) AS mean_events,
       median(seconds) AS median_seconds
FROM sessions
GROUP BY ALL
