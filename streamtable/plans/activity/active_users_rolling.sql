WITH days AS (
    SELECT DATE '2023-12-25' + n::INT AS activity_date FROM range(70) days(n)
), active AS (
    SELECT DISTINCT user_id, event_date FROM distinct_events
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (event_date = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (event_date > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM days LEFT JOIN active ON event_date BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
