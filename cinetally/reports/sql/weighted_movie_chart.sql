WITH scored AS (
    SELECT movieid, title, count(*) AS vote_count, avg(rating) AS avg_rating,
           (sum(rating) + 25 * (SELECT avg(rating) FROM votes)) / (count(*) + 25) AS score
    FROM votes JOIN movie_titles USING (movieid)
    GROUP BY movieid, title
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, movieid)::INTEGER AS rank, *
FROM scored
QUALIFY rank <= 100
