SELECT dimension, nullif(lower(trim(raw, ' ')), '') AS dim_value, count(*) AS n_users,
       count(*) / (SELECT count(*) FROM stored_users) AS share
FROM (
    SELECT unnest(['gender', 'city', 'mail_domain']) AS dimension,
           unnest([gender, regexp_extract(address, ',([^,]*)$', 1),
                   regexp_extract(email, '@([^@]*)$', 1)]) AS raw
    FROM stored_users
)
GROUP BY dimension, dim_value
