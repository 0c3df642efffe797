SELECT age,
       row_number() OVER (
           PARTITION BY age ORDER BY avg(rating) DESC, count(*) DESC, movieid)::INTEGER AS rank,
       movieid, title, count(*) AS vote_count, avg(rating) AS avg_rating
FROM votes JOIN user_profiles USING (userid) JOIN movie_titles USING (movieid)
WHERE age IN (1, 18, 25, 35, 45, 50, 56)
GROUP BY age, movieid, title
HAVING count(*) >= 10
QUALIFY rank <= 10
