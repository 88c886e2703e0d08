SELECT date_trunc('hour', created_at) AS hour_start, gender, count(*) AS n_rows,
       count(DISTINCT email) AS n_emails, min(written_at) + INTERVAL 86400 SECOND AS next_expiry
FROM current_writes
WHERE written_at + INTERVAL 86400 SECOND > TIMESTAMPTZ '2024-02-27 06:00:00Z'
GROUP BY ALL
