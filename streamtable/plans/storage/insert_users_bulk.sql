WITH offered AS (
    SELECT 'user_accounts' AS source_table, user_id AS source_id, * FROM user_accounts
    UNION ALL BY NAME
    SELECT 'signup_forms' AS source_table, form_id AS source_id, submitted_at AS created_at, *
    FROM signup_forms
)
SELECT source_table, source_id, first_name, last_name, gender, NULL::VARCHAR AS address,
       post_code::VARCHAR AS post_code, email, phone, created_at,
       strftime(created_at, '%Y') AS year, strftime(created_at, '%m') AS month,
       strftime(created_at, '%d') AS day
FROM offered
WHERE created_at IS NOT NULL
