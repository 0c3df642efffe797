WITH entries AS (
    SELECT *, count(movieid) OVER (PARTITION BY movieid) AS id_rows,
           string_split(nullif(genres, ''), '|') AS pieces,
           (SELECT list(genre) FROM genre_names) AS allowed
    FROM movies
), judged AS (
    SELECT movieid, title, genres, unnest([
        CASE WHEN movieid IS NULL THEN 'null_id' END,
        CASE WHEN id_rows > 1 THEN 'repeated_id' END,
        CASE WHEN title IS NULL OR trim(title, ' ') = '' THEN 'no_title'
             WHEN NOT regexp_matches(title, '\([0-9]{4}\) *$') THEN 'no_year' END,
        CASE WHEN pieces IS NULL THEN 'no_genres' END,
        CASE WHEN NOT list_has_all(allowed, pieces) THEN 'unknown_genre' END,
        CASE WHEN list_unique(pieces) < len(pieces) THEN 'repeated_genre' END]) AS issue
    FROM entries
)
SELECT * FROM judged WHERE issue IS NOT NULL
