WITH tastes AS (
    SELECT userid, genre, count(*) FILTER (rating >= 4) AS liked_count, count(*) AS vote_count,
           avg(rating) AS avg_rating
    FROM votes JOIN movie_genres USING (movieid)
    WHERE userid IS NOT NULL
    GROUP BY userid, genre
)
SELECT userid,
       row_number() OVER (
           PARTITION BY userid ORDER BY liked_count DESC, avg_rating DESC, genre)::INTEGER AS rank,
       genre, liked_count, vote_count, avg_rating
FROM tastes
WHERE liked_count > 0
QUALIFY rank <= 3
