SELECT event_id, user_id, event_type, event_ms, created_at,
       cardinality(event_data)::INT AS n_entries, event_data['page'] AS page
FROM distinct_events
