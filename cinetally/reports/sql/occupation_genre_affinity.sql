SELECT occupation, genre, count(*) AS vote_count, avg(rating) AS avg_rating,
       (count(*) / sum(count(*)) OVER (PARTITION BY occupation))
           / (sum(count(*)) OVER (PARTITION BY genre) / sum(count(*)) OVER ()) AS lift
FROM votes JOIN user_profiles USING (userid) JOIN movie_genres USING (movieid)
WHERE occupation BETWEEN 0 AND 20
GROUP BY occupation, genre
