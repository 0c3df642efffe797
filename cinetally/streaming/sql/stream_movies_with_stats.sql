SELECT movies.*, (SELECT count(rating) FROM ratings WHERE movieid = movies.movieid) AS rating_count,
       max_rating, min_rating, avg_rating
FROM movies LEFT JOIN rating_stats USING (movieid)
