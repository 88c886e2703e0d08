SELECT s.event_id AS signup_id, s.user_id, s.event_time AS signup_at,
       count(p.event_id) AS n_purchases, min(p.event_time) AS first_purchase_at
FROM distinct_events s
LEFT JOIN distinct_events p ON p.user_id = s.user_id AND p.event_type = 'purchase'
    AND p.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 24 HOUR
WHERE s.event_type = 'signup' AND s.event_time IS NOT NULL AND s.user_id IS NOT NULL
GROUP BY ALL
