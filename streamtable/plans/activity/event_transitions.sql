WITH pairs AS (
    SELECT lag(event_type) OVER history AS from_type, event_type AS to_type,
           (event_ms - lag(event_ms) OVER history) / 1000 AS seconds
    FROM distinct_events
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_ms, event_id)
)
SELECT from_type, to_type, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
       avg(seconds) AS mean_gap_seconds
FROM pairs
WHERE seconds <= 1800
GROUP BY from_type, to_type
