WITH remaining AS (
    SELECT * FROM ranked_ratings ANTI JOIN account_closures USING (userid)
), remaining_stats AS (
    SELECT movieid, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
    FROM remaining
    GROUP BY movieid
)
SELECT 'ratings' AS table_name, * EXCLUDE (rank) FROM remaining
UNION ALL BY NAME
SELECT 'top_movies_per_user' AS table_name, * FROM remaining WHERE rank <= 3
UNION ALL BY NAME
SELECT 'movies_with_stats' AS table_name, * FROM movies LEFT JOIN remaining_stats USING (movieid)
