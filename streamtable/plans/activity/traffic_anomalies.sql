WITH hours AS (
    SELECT hour_start, count(event_id) AS n_events
    FROM generate_series(TIMESTAMPTZ '2023-12-25 00:00:00Z', TIMESTAMPTZ '2024-03-03 23:00:00Z',
                         INTERVAL 1 HOUR) hours(hour_start)
    LEFT JOIN distinct_events ON date_trunc('hour', event_time) = hour_start
    GROUP BY ALL
), compared AS (
    SELECT *, median(n_events) OVER (PARTITION BY isodow(hour_start), hour(hour_start))
        AS usual_events
    FROM hours
)
SELECT *, CASE WHEN n_events > 3 * usual_events AND n_events - usual_events >= 10 THEN 'surge'
               WHEN 3 * n_events < usual_events AND usual_events - n_events >= 10 THEN 'drop'
               ELSE 'normal' END AS verdict
FROM compared
