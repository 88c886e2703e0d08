WITH signups AS (
    SELECT user_id, min(event_time) AS signed_up, min(event_date) AS signup_date
    FROM distinct_events
    WHERE event_type = 'signup' AND event_time IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
), views AS (
    SELECT *, (SELECT min(event_time) FROM distinct_events e WHERE e.user_id = u.user_id
               AND event_type = 'view' AND event_time > signed_up) AS viewed
    FROM signups u
), carts AS (
    SELECT *, (SELECT min(event_time) FROM distinct_events e WHERE e.user_id = u.user_id
               AND event_type = 'cart' AND event_time > viewed) AS carted
    FROM views u
), purchases AS (
    SELECT *, (SELECT min(event_time) FROM distinct_events e WHERE e.user_id = u.user_id
               AND event_type = 'purchase' AND event_time > carted) AS purchased
    FROM carts u
)
SELECT date_trunc('week', signup_date)::DATE AS signup_week, count(*) AS n_signup,
       count(viewed) AS n_view, count(carted) AS n_cart, count(purchased) AS n_purchase,
       avg(epoch_ms(purchased) - epoch_ms(signed_up)) / 1000 AS mean_seconds_to_purchase
FROM purchases
GROUP BY ALL
