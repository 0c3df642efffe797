WITH history AS (
    SELECT 'old' AS age, * FROM ratings_and_updates WHERE update_id IS NULL
    UNION ALL
    SELECT 'new', * FROM ratings_and_updates
), current_votes AS (
    SELECT * FROM history
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY age, userid, movieid
        ORDER BY rated_at DESC NULLS LAST, update_id DESC NULLS LAST, rating DESC) = 1
), lists AS (
    SELECT *, row_number() OVER (PARTITION BY age, userid ORDER BY rating DESC, movieid) AS rank
    FROM current_votes
    QUALIFY rank <= 3
)
SELECT userid, rank::INTEGER AS rank,
       max(movieid) FILTER (age = 'old') AS old_movieid,
       max(rating) FILTER (age = 'old') AS old_rating,
       max(movieid) FILTER (age = 'new') AS new_movieid,
       max(rating) FILTER (age = 'new') AS new_rating
FROM lists
GROUP BY userid, rank
HAVING old_movieid IS DISTINCT FROM new_movieid OR old_rating IS DISTINCT FROM new_rating
