SELECT movieid, 'unlisted' AS status, count(*) AS rating_rows, 0::BIGINT AS catalog_rows,
       count(DISTINCT userid) AS user_count
FROM ratings ANTI JOIN movies USING (movieid)
WHERE movieid IS NOT NULL
GROUP BY movieid
UNION ALL
SELECT movieid, 'unrated', 0, count(*), 0
FROM movies ANTI JOIN ratings USING (movieid)
WHERE movieid IS NOT NULL
GROUP BY movieid
