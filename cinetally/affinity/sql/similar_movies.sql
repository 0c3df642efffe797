WITH scaled AS (
    SELECT userid, movieid, rating::DOUBLE AS rating,
           sqrt(sum(rating::DOUBLE * rating) OVER (PARTITION BY movieid)) AS norm
    FROM latest_votes
), pairs AS (
    SELECT a.movieid, b.movieid AS similar_movieid, count(*) AS common_raters,
           sum(a.rating * b.rating) / any_value(a.norm * b.norm) AS similarity
    FROM scaled a JOIN scaled b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY a.movieid, b.movieid
    HAVING common_raters >= 5
)
SELECT movieid,
       row_number() OVER (
           PARTITION BY movieid ORDER BY round(similarity, 9) DESC, similar_movieid
       )::INTEGER AS rank,
       similar_movieid, common_raters, similarity
FROM pairs
QUALIFY rank <= 10
