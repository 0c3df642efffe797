WITH cleaned AS (
    SELECT userid,
           CASE WHEN trim(p.gender, ' ') IN ('M', 'm') THEN 'M'
                WHEN trim(p.gender, ' ') IN ('F', 'f') THEN 'F' END AS gender,
           CASE WHEN p.age IN (1, 18, 25, 35, 45, 50, 56) THEN p.age END AS age,
           CASE WHEN p.occupation BETWEEN 0 AND 20 THEN p.occupation END AS occupation,
           nullif(regexp_extract(zip_code, '^ *([0-9]{5})(-[0-9]{4})? *$', 1), '') AS zip5,
           list_count([p.gender, p.zip_code]) + list_count([p.age, p.occupation]) AS given
    FROM user_profiles p
)
SELECT * EXCLUDE (given),
       (given - list_count([gender, zip5]) - list_count([age, occupation]))::INTEGER
           AS rejected_fields
FROM cleaned
