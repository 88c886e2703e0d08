-- Each event once, with its time if that lies in the years 1 to 9999.
SELECT DISTINCT ON (event_id) *,
       CASE WHEN event_ms BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(event_ms) AT TIME ZONE 'UTC' END AS event_time,
       CASE WHEN event_time IS NOT NULL THEN epoch_ms(event_ms)::DATE END AS event_date
FROM user_events
