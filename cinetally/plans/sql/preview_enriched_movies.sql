WITH head AS (
    SELECT row_number() OVER (
        ORDER BY movieid NULLS FIRST, title NULLS FIRST, genres NULLS FIRST)::INTEGER AS row_no, *
    FROM movies
    QUALIFY row_no <= 10
)
SELECT 'movies' AS table_name, * FROM head
UNION ALL BY NAME
SELECT 'movies_with_stats' AS table_name, * FROM head LEFT JOIN rating_stats USING (movieid)
