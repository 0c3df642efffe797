WITH originals AS (
    SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY title, genres) = 1
)
SELECT update_id, userid, u.movieid, rating, rated_at,
       CASE WHEN removed THEN 'withdrawn'
            WHEN edit_id IS NOT NULL THEN 'edited'
            WHEN o.movieid IS NOT NULL THEN 'original'
            ELSE 'unlisted' END AS status,
       CASE status WHEN 'edited' THEN e.title WHEN 'original' THEN o.title END AS title,
       CASE status WHEN 'edited' THEN e.genres WHEN 'original' THEN o.genres END AS genres,
       edit_id
FROM distinct_updates u
LEFT JOIN movie_updates e ON e.movieid = u.movieid AND edited_at <= received_at
LEFT JOIN originals o ON o.movieid = u.movieid
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY edited_at DESC, edit_id DESC) = 1
