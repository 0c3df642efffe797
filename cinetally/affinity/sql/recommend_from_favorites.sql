WITH favorites AS (
    SELECT userid, movieid AS favorite FROM likes
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY rating DESC, movieid) <= 3
), neighbours AS (
    SELECT a.movieid AS favorite, b.movieid, count(*) AS overlap
    FROM likes a JOIN likes b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY a.movieid, b.movieid
    QUALIFY row_number() OVER (PARTITION BY a.movieid ORDER BY count(*) DESC, b.movieid) <= 20
), candidates AS (
    SELECT userid, movieid, sum(overlap)::BIGINT AS score
    FROM favorites JOIN neighbours USING (favorite) ANTI JOIN ratings USING (userid, movieid)
    GROUP BY userid, movieid
)
SELECT userid,
       row_number() OVER (PARTITION BY userid ORDER BY score DESC, movieid)::INTEGER AS rank,
       movieid, score
FROM candidates
QUALIFY rank <= 5
