WITH names AS (
    SELECT lower(trim(address, ' ')) AS place,
           lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS name, count(*) AS n
    FROM stored_users
    WHERE trim(address, ' ') <> '' AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
    GROUP BY ALL
), pairs AS (
    -- DuckDB's levenshtein counts bytes, so each pair is spelled in one-byte letters first.
    SELECT place AS address, a.name AS name_a, b.name AS name_b, a.n AS n_a, b.n AS n_b,
           array_to_string(list_sort(list_distinct(string_split(a.name || b.name, ''))), '')
               AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM names a JOIN names b USING (place)
    WHERE a.name < b.name
)
SELECT address, name_a, name_b,
       levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes))::INT
           AS distance,
       n_a, n_b
FROM pairs
WHERE distance <= 2
