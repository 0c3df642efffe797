SELECT * FROM ratings_and_updates
WHERE userid IS NOT NULL AND movieid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid, movieid
    ORDER BY rated_at DESC NULLS LAST, update_id DESC NULLS LAST, rating DESC NULLS LAST) = 1
