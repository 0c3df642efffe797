WITH places AS (
    SELECT movieid, rank() OVER (PARTITION BY userid ORDER BY max(rating) DESC) AS place
    FROM votes
    WHERE userid IS NOT NULL AND movieid IS NOT NULL
    GROUP BY userid, movieid
)
SELECT movieid, count(*) FILTER (place <= 3) AS fan_count,
       count(*) FILTER (place = 1) AS first_place_count, count(*) AS rater_count,
       fan_count / rater_count AS fan_share
FROM places
GROUP BY movieid
HAVING fan_count > 0
