WITH users AS (
    SELECT lower(trim(regexp_extract(address, ',([^,]*)$', 1), ' ')) AS city,
           lower(trim(email, ' ')) AS person, regexp_extract(person, '@([^@]*)$', 1) AS mail_domain
    FROM stored_users
), counts AS (
    SELECT city, mail_domain, count(DISTINCT person) AS n_emails
    FROM users
    WHERE city <> '' AND mail_domain <> ''
    GROUP BY ALL
)
SELECT city,
       (row_number() OVER (PARTITION BY city ORDER BY n_emails DESC, mail_domain))::INT AS rank_no,
       mail_domain, n_emails
FROM counts
QUALIFY rank_no <= 3
