SELECT update_id, userid, movieid, rating, rated_at,
       EXISTS (SELECT 1 FROM movies WHERE movieid = u.movieid) AS listed,
       received_second - 86400 > rated_at AS late
FROM distinct_updates u
