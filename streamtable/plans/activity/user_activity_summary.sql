SELECT user_id, count(a.user_id) > 0 AS has_account, count(event_id) AS n_events,
       count(DISTINCT event_date) AS n_active_days,
       min(event_time) AS first_event_at, max(event_time) AS last_event_at,
       last(event_type ORDER BY event_time, event_id) FILTER (event_time IS NOT NULL)
           AS last_event_type,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       coalesce(sum(try_cast(event_data['amount'] AS DECIMAL(38, 2))) FILTER (
           event_type = 'purchase'
           AND regexp_full_match(event_data['amount'], '-?[0-9]{1,12}(\.[0-9]{1,2})?')), 0)
           AS revenue
FROM user_accounts a FULL JOIN distinct_events USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
