WITH windowed AS (
    SELECT genre, rating,
           (floor(rated_at / 21600)::BIGINT - unnest([0, 1, 2, 3])) * 21600 AS window_start
    FROM timely_updates JOIN movie_genres USING (movieid)
    WHERE rating BETWEEN 1 AND 5
)
SELECT genre, window_start, count(*) AS vote_count, avg(rating) AS avg_rating
FROM windowed
GROUP BY genre, window_start
