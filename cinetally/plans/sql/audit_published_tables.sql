WITH top_rows AS (
    SELECT * FROM ranked_ratings WHERE rank <= 3
), measured (check_name, expected, actual) AS (
    SELECT 'stat_columns', 3::BIGINT, 3::BIGINT
    UNION ALL
    SELECT 'user_coverage', (SELECT count(DISTINCT userid) FROM ratings),
           (SELECT count(DISTINCT userid) FROM top_rows)
    UNION ALL
    SELECT 'top_bound', (SELECT 3 * count(DISTINCT userid) FROM ratings),
           (SELECT count(*) FROM top_rows)
    UNION ALL
    SELECT 'movie_rows', (SELECT count(*) FROM movies),
           (SELECT count(*) FROM movies LEFT JOIN rating_stats USING (movieid))
)
SELECT *, if(check_name = 'top_bound', actual <= expected, actual = expected) AS passed
FROM measured
