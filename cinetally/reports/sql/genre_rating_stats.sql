SELECT genre, count(DISTINCT movieid) AS movie_count, count(rating) AS vote_count,
       count(DISTINCT userid) AS user_count, max(rating) AS max_rating, min(rating) AS min_rating,
       avg(rating) AS avg_rating
FROM movie_genres LEFT JOIN votes USING (movieid)
GROUP BY genre
