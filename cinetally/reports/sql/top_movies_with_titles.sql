SELECT userid, rank, movieid, rating, title, avg_rating, rating::DOUBLE - avg_rating AS above_avg
FROM ranked_ratings
LEFT JOIN (SELECT * FROM movie_titles LEFT JOIN rating_stats USING (movieid)) USING (movieid)
WHERE rank <= 3
