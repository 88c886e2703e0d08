WITH measured AS (
    SELECT *, coalesce(greatest(length(first_name), length(last_name), length(email)) > 255
                       OR length(phone) > 20 OR length(nationality) > 5, false) AS too_long
    FROM user_accounts
), claimed AS (
    SELECT *, min(user_id) FILTER (NOT too_long) OVER (PARTITION BY email) AS first_id
    FROM measured
)
SELECT user_id,
       CASE WHEN too_long THEN 'too_long'
            WHEN email IS NOT NULL AND first_id < user_id THEN 'duplicate_email'
            ELSE 'loaded' END AS outcome,
       email,
       if(outcome = 'duplicate_email', first_id, NULL) AS holder_id,
       coalesce(created_at, TIMESTAMPTZ '2024-03-04 00:00:00Z') AS created_at
FROM claimed
