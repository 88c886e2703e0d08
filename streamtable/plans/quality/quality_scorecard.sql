WITH fields AS (
    SELECT *, [if(kinds[name] = 'VARCHAR', nullif(texts[name], ''), NULL)
               FOR name IN ['id', 'registered_date', 'email', 'username']] AS critical
    FROM parsed_messages
    WHERE source_table = 'user_messages'
), flags AS (
    SELECT msg_timestamp, NOT is_object AS malformed,
           is_object AND list_count(critical) < 4 AS incomplete,
           critical[1] IS NOT NULL AND row_number() OVER (
               PARTITION BY critical[1] ORDER BY msg_timestamp, msg_partition, msg_offset) > 1
               AS duplicate,
           coalesce(
               regexp_full_match(critical[2],
                                 '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z')
               AND critical[2] >= '0001'
               AND epoch_us(msg_timestamp) - epoch_us(try_cast(critical[2] AS TIMESTAMP)) >= 30e6,
               false) AS stale
    FROM fields
)
SELECT msg_timestamp::DATE AS msg_date, count(*) AS n_messages,
       count(*) FILTER (malformed) AS n_malformed, count(*) FILTER (incomplete) AS n_incomplete,
       count(*) FILTER (duplicate) AS n_duplicate, count(*) FILTER (stale) AS n_stale,
       count(*) FILTER (NOT (malformed OR incomplete OR duplicate OR stale)) AS n_clean,
       n_clean / n_messages AS clean_share
FROM flags
GROUP BY msg_date
