WITH received AS (
    SELECT 1 AS run_no, *
    FROM distinct_events
    WHERE created_at < TIMESTAMPTZ '2024-02-26 00:00:00+00'
    UNION ALL
    SELECT 2, * FROM distinct_events
), marked AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY run_no, user_id ORDER BY event_ms)
        AS silence
    FROM received
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800000)
        OVER (PARTITION BY run_no, user_id ORDER BY event_ms) AS session_no
    FROM marked
), facts AS (
    SELECT run_no, min(event_date) AS event_date, max(event_ms) - min(event_ms) AS length_ms
    FROM numbered
    GROUP BY run_no, user_id, session_no
    UNION ALL BY NAME
    SELECT run_no, event_date, event_id, user_id FROM received
)
SELECT run_no, event_date, count(event_id) AS n_events, count(DISTINCT user_id) AS n_users,
       count(length_ms) AS n_sessions, coalesce(sum(length_ms), 0)::BIGINT AS session_ms
FROM facts
GROUP BY run_no, event_date
