WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time)
        - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM distinct_events
    WHERE abs(epoch_us(created_at) - epoch_us(event_time)) <= 3600e6
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n_events,
       count(*) FILTER (event_type = 'error') AS n_errors,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       coalesce(sum(try_cast(event_data['amount'] AS DECIMAL(38, 2))) FILTER (
           event_type = 'purchase'
           AND regexp_full_match(event_data['amount'], '-?[0-9]{1,12}(\.[0-9]{1,2})?')), 0)
           AS revenue
FROM placed
GROUP BY window_start
