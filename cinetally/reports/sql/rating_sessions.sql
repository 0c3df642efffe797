WITH paused AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY userid ORDER BY rated_at) AS pause
    FROM timed_ratings
    WHERE userid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800)
        OVER (PARTITION BY userid ORDER BY rated_at) AS session_no
    FROM paused
)
SELECT userid, session_no, min(rated_at) AS started_at, max(rated_at) AS ended_at,
       count(*) AS rating_rows, count(DISTINCT movieid) AS movie_count,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
FROM numbered
GROUP BY userid, session_no
