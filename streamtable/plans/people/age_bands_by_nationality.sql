WITH profiles AS (
    SELECT if(kinds['nationality'] = 'VARCHAR', upper(trim(texts['nationality'], ' ')), '') AS nat,
           if(kinds['gender'] = 'VARCHAR', lower(trim(texts['gender'], ' ')), '') AS sex,
           if(kinds['age'] LIKE '%BIGINT' AND try_cast(texts['age'] AS INT) BETWEEN 0 AND 120,
              try_cast(texts['age'] AS INT), NULL) AS age
    FROM parsed_messages
    WHERE source_table = 'profile_messages' AND is_object
), bands AS (
    SELECT nullif(nat, '') AS nationality, nullif(sex, '') AS gender, age // 10 * 10 AS age_band,
           count(*) AS n_profiles, avg(age) AS mean_age
    FROM profiles
    GROUP BY ALL
)
SELECT nationality, gender, age_band, n_profiles,
       n_profiles / sum(n_profiles) OVER (PARTITION BY nationality) AS share, mean_age
FROM bands
