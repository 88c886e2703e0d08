SELECT submitted_at::DATE AS registered_on, count(*) AS n_users,
       count(DISTINCT lower(first_name || '.' || last_name) || name_suffix || '@' || mail_domain)
           AS n_emails
FROM signup_forms
GROUP BY ALL
