WITH films AS (
    SELECT title, min(movieid) AS canonical_id, count(DISTINCT movieid) AS entry_count,
           count(rating) AS vote_count, avg(rating) AS avg_rating
    FROM normalized_titles LEFT JOIN votes USING (movieid)
    WHERE title <> ''
    GROUP BY title
)
SELECT movieid, canonical_id, entry_count, vote_count, avg_rating
FROM normalized_titles JOIN films USING (title)
WHERE entry_count > 1
