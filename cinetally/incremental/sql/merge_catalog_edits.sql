WITH last_edits AS (
    SELECT * FROM movie_updates
    WHERE movieid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT movieid, title, genres, edit_id FROM last_edits WHERE removed IS NOT TRUE
UNION ALL
SELECT movieid, title, genres, NULL FROM movies ANTI JOIN last_edits USING (movieid)
