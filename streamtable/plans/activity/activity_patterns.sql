WITH grid AS (
    SELECT (n // 24)::INT AS weekday_no, (n % 24)::INT AS hour_of_day FROM range(168) hours(n)
)
SELECT weekday_no, hour_of_day, count(event_id) AS n_events, count(DISTINCT user_id) AS n_users,
       n_events / (SELECT nullif(count(event_time), 0) FROM distinct_events) AS share
FROM grid
LEFT JOIN distinct_events ON isodow(event_date) - 1 = weekday_no AND hour(event_time) = hour_of_day
GROUP BY weekday_no, hour_of_day
