SELECT grouping(ingest_date, region_name, gender)::INT AS rollup_level,
       ingest_date, region_name, gender, count(*) AS n_signups, count(DISTINCT email) AS n_emails
FROM (SELECT *, created_at::DATE AS ingest_date FROM stored_users)
LEFT JOIN post_codes USING (post_code)
GROUP BY CUBE (ingest_date, region_name, gender)
HAVING count(*) > 0
