SELECT movies.*, coalesce(rating_count, 0) AS rating_count, max_rating, min_rating, avg_rating
FROM movies
LEFT JOIN (
    SELECT movieid, count(rating) AS rating_count, max(rating) AS max_rating,
           min(rating) AS min_rating, avg(rating) AS avg_rating
    FROM ratings_and_updates
    GROUP BY movieid) USING (movieid)
