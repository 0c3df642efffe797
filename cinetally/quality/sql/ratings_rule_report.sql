WITH counted (rule_name, violations) AS (
    SELECT 'null_field', count(*) FROM ratings
    WHERE userid IS NULL OR movieid IS NULL OR rating IS NULL OR rated_at IS NULL
    UNION ALL
    SELECT 'not_whole_star', count(*) FROM ratings WHERE rating NOT IN (1, 2, 3, 4, 5)
    UNION ALL
    SELECT 'bad_time', count(*) FROM ratings WHERE rated_at <= 0 OR rated_at >= 4102444800
    UNION ALL
    SELECT 'unknown_movie', count(movieid) FROM ratings ANTI JOIN movies USING (movieid)
    UNION ALL
    SELECT 'unknown_user', count(userid) FROM ratings ANTI JOIN user_profiles USING (userid)
    UNION ALL
    SELECT 'repeated_row', (SELECT count(*) FROM ratings) - count(*)
    FROM (SELECT DISTINCT * FROM ratings)
    UNION ALL
    SELECT 'repeated_pair', count(*) - count(DISTINCT (userid, movieid)) FROM ratings
    WHERE userid IS NOT NULL AND movieid IS NOT NULL
    UNION ALL
    SELECT 'under_20_ratings', count(userid)
    FROM (SELECT userid FROM ratings GROUP BY userid HAVING count(*) < 20)
)
SELECT *, violations = 0 AS passed FROM counted
