SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY avg(rating) DESC, count(*) DESC, movieid)::INTEGER AS rank,
       movieid, title, count(*) AS vote_count, avg(rating) AS avg_rating
FROM votes JOIN movie_genres USING (movieid) JOIN movie_titles USING (movieid)
GROUP BY genre, movieid, title
HAVING count(*) >= 20
QUALIFY rank <= 10
