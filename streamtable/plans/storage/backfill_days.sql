WITH after_backfill AS (
    SELECT year, month, day, false AS rebuilt, email, created_at
    FROM current_writes
    WHERE NOT (year = '2024' AND month = '02' AND day IN ('26', '27', '28', '29'))
    UNION ALL
    SELECT strftime(msg_timestamp, '%Y'), strftime(msg_timestamp, '%m'),
           strftime(msg_timestamp, '%d'), true, texts['email'], msg_timestamp
    FROM parsed_messages
    WHERE source_table = 'user_messages'
      AND msg_timestamp::DATE BETWEEN DATE '2024-02-26' AND DATE '2024-02-29'
)
SELECT year, month, day, rebuilt, count(*) AS n_rows, count(DISTINCT email) AS n_emails,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM after_backfill
GROUP BY ALL
