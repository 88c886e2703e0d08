WITH arrivals AS (
    SELECT *, epoch_us(created_at) - event_ms * 1000 AS latency,
           max(event_ms) OVER (PARTITION BY user_id ORDER BY epoch_us(created_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM distinct_events
    WHERE event_time IS NOT NULL AND created_at IS NOT NULL
)
SELECT created_at::DATE AS arrival_date, count(*) AS n_events,
       count(*) FILTER (latency > 60e6) AS n_over_minute,
       count(*) FILTER (latency > 3600e6) AS n_over_hour,
       count(*) FILTER (latency > 86400e6) AS n_over_day,
       count(*) FILTER (latency < 0) AS n_ahead,
       count(user_id) FILTER (newest_before > event_ms) AS n_out_of_order
FROM arrivals
GROUP BY ALL
