WITH labelled AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN try(json_array_length(body, '$.results')) > 0 THEN 'published'
        ELSE 'no_results' END AS outcome
    FROM profile_responses
), entries AS (
    SELECT *, if(outcome = 'published', try(json_normalize(body -> '$.results[0]')), NULL) AS entry
    FROM labelled
)
SELECT response_id, outcome,
       entry ->> '$.name.first' AS first_name, entry ->> '$.name.last' AS last_name,
       entry ->> '$.gender' AS gender, entry ->> '$.email' AS email,
       entry ->> '$.dob.date' AS dob,
       if(json_type(entry, '$.dob.age') LIKE '%BIGINT', try_cast(entry ->> '$.dob.age' AS INT),
          NULL) AS age,
       entry ->> '$.phone' AS phone, entry ->> '$.cell' AS cell, entry ->> '$.nat' AS nationality,
       entry ->> '$.picture.large' AS picture,
       (entry ->> '$.location.street.number') || ' ' || (entry ->> '$.location.street.name')
           || ', ' || (entry ->> '$.location.city') || ', ' || (entry ->> '$.location.state')
           || ', ' || (entry ->> '$.location.country') AS address,
       entry ->> '$.location.postcode' AS postcode
FROM entries
