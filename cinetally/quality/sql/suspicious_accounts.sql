WITH accounts AS (
    SELECT userid, count(*) AS vote_count, count(DISTINCT movieid) AS movie_count,
           list(DISTINCT rating ORDER BY rating) AS given
    FROM votes
    WHERE userid IS NOT NULL AND movieid IS NOT NULL
    GROUP BY userid
    HAVING vote_count >= 20
)
SELECT userid, 'same_stars' AS sign, vote_count, movie_count FROM accounts WHERE len(given) = 1
UNION ALL
SELECT userid, 'only_extremes', vote_count, movie_count FROM accounts WHERE given = [1, 5]
UNION ALL
SELECT userid, 'repeats', vote_count, movie_count FROM accounts WHERE vote_count >= 2 * movie_count
