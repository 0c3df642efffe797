WITH counted AS (
    SELECT userid, movieid, count(*) OVER (PARTITION BY movieid) AS fans FROM likes
), pairs AS (
    SELECT a.movieid, b.movieid AS also_movieid, a.fans, b.fans AS also_fans, count(*) AS both_count
    FROM counted a JOIN counted b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY ALL
)
SELECT movieid, also_movieid, both_count, both_count / fans AS confidence,
       both_count / fans / (also_fans / (SELECT count(DISTINCT userid) FROM likes)) AS lift
FROM pairs
WHERE both_count >= 10 AND 4 * both_count >= fans
