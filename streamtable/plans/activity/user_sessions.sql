WITH marked AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS silence
    FROM distinct_events
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence IS NULL OR silence > 1800000)
        OVER (PARTITION BY user_id ORDER BY event_ms) AS session_no
    FROM marked
)
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_events
FROM numbered
GROUP BY ALL
