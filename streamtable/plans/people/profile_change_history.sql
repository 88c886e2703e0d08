WITH records AS (
    SELECT lower(trim(email, ' ')) AS person, address, post_code, phone, created_at,
           row_number() OVER history AS place,
           lag([address, post_code, phone]) OVER history
               IS DISTINCT FROM [address, post_code, phone] AS changed
    FROM stored_users
    WHERE trim(email, ' ') <> ''
    WINDOW history AS (
        PARTITION BY lower(trim(email, ' ')) ORDER BY created_at, msg_partition, msg_offset)
), versions AS (
    SELECT person, version_no, address, post_code, phone, min(created_at) AS valid_from,
           count(*) AS n_records
    FROM (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY person ORDER BY place) AS version_no
        FROM records
    )
    GROUP BY ALL
)
SELECT person AS email, version_no, address, post_code, phone, valid_from,
       lead(valid_from) OVER (PARTITION BY person ORDER BY version_no) AS valid_to, n_records
FROM versions
