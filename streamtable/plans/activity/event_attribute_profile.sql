WITH entries AS (
    SELECT event_type, n_of_type, unnest(map_entries(event_data)) AS entry
    FROM (SELECT *, count(*) OVER (PARTITION BY event_type) AS n_of_type FROM distinct_events)
), counts AS (
    SELECT event_type, n_of_type, entry.key AS data_key, entry.value AS value, count(*) AS n
    FROM entries
    WHERE entry.value IS NOT NULL
    GROUP BY ALL
)
SELECT event_type, data_key, sum(n)::BIGINT AS n_events, sum(n) / max(n_of_type) AS coverage,
       count(*) AS n_values, first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM counts
GROUP BY ALL
