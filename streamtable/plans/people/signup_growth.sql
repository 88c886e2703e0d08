WITH signups AS (
    SELECT created_at::DATE AS ingest_date, nullif(lower(trim(email, ' ')), '') AS person
    FROM user_writes
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY written_at) = 1
), labelled AS (
    SELECT *, EXISTS (FROM signups e WHERE e.person = s.person AND e.ingest_date < s.ingest_date)
        AS is_known
    FROM signups s
)
SELECT ingest_date, count(*) AS n_signups,
       count(DISTINCT person) FILTER (NOT is_known) AS n_new,
       count(DISTINCT person) FILTER (is_known) AS n_returning,
       (SELECT count(DISTINCT person) FROM signups e WHERE e.ingest_date <= j.ingest_date)
           AS total_people,
       (SELECT count(*) FROM signups e WHERE j.ingest_date - e.ingest_date BETWEEN 0 AND 6) / 7
           AS avg_signups_7d
FROM labelled j
GROUP BY ingest_date
