SELECT * FROM movies LEFT JOIN rating_stats USING (movieid)
