WITH kept_ratings AS (
    SELECT userid, movieid, rating, rated_at
    FROM rating_records
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IN (1, 2, 3, 4, 5)
    QUALIFY row_number() OVER (
        PARTITION BY userid, movieid ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
), movie_entries AS (
    SELECT *, true AS listed
    FROM movie_records
    QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY title, genres) = 1
), user_entries AS (
    SELECT integers[1] AS userid, texts[2] AS gender, try_cast(integers[3] AS INTEGER) AS age,
           try_cast(integers[4] AS INTEGER) AS occupation, texts[5] AS zip_code, true AS has_profile
    FROM export_lines
    WHERE file = 'users'
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY gender, age, occupation, zip_code) = 1
)
SELECT userid, movieid, rating, rated_at, listed IS NOT NULL AS listed, title,
       try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER) AS release_year,
       list_sort(list_distinct(list_transform(
           string_split(coalesce(genres, ''), '|'), lambda piece: nullif(trim(piece, ' '), '')
       ))) AS genres,
       has_profile IS NOT NULL AS has_profile, gender, age, occupation, zip_code
FROM kept_ratings
LEFT JOIN movie_entries USING (movieid)
LEFT JOIN user_entries USING (userid)
