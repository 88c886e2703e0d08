SELECT d.event_id, d.user_id, d.event_type, e.event_time,
       a.user_id IS NOT NULL AS matched, a.nationality,
       floor((epoch_us(e.event_time) - epoch_us(a.created_at)) / 86400e6)::BIGINT
           AS account_age_days
FROM user_events d
JOIN distinct_events e USING (event_id)
LEFT JOIN user_accounts a ON a.user_id = d.user_id
