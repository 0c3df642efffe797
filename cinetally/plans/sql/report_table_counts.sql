SELECT 'ratings' AS table_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'movies_with_stats', count(*) FROM movies LEFT JOIN rating_stats USING (movieid)
UNION ALL SELECT 'top_movies_per_user', count(*) FROM ranked_ratings WHERE rank <= 3
