SELECT 'top_movies_per_user' AS table_name, * FROM top_rating_records
UNION ALL BY NAME
SELECT 'movies_with_stats' AS table_name, * FROM enriched_movie_records
