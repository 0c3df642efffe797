WITH votes AS (
    SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5
), timed_ratings AS (
    SELECT *, DATE '1970-01-01' + (rated_at // 86400)::INTEGER AS rating_date
    FROM ratings
    WHERE rated_at > 0 AND rated_at < 4102444800
), latest_votes AS (
    SELECT * FROM votes
    WHERE userid IS NOT NULL AND movieid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid, movieid ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
), likes AS (
    SELECT userid, movieid, max(rating) AS rating
    FROM ratings
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating BETWEEN 4 AND 5
    GROUP BY userid, movieid
), ranked_ratings AS (
    SELECT *, row_number() OVER (
        PARTITION BY userid
        ORDER BY rating DESC NULLS LAST, movieid NULLS LAST, rated_at NULLS LAST)::INTEGER AS rank
    FROM ratings
), rating_stats AS (
    SELECT movieid, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
    FROM ratings
    GROUP BY movieid
), movie_titles AS (
    SELECT movieid, min(title) AS title FROM movies WHERE movieid IS NOT NULL GROUP BY movieid
), normalized_titles AS (
    SELECT movieid, regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') AS title
    FROM movie_titles
), movie_genres AS (
    SELECT DISTINCT movieid, trim(piece, ' ') AS genre
    FROM (SELECT movieid, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE movieid IS NOT NULL AND trim(piece, ' ') <> ''
), distinct_updates AS (
    SELECT DISTINCT *, floor(epoch_us(received_at) / 1000000)::BIGINT AS received_second
    FROM rating_updates
), timely_updates AS (
    SELECT * FROM distinct_updates
    WHERE rated_at BETWEEN received_second - 86400 AND received_second + 86400
), ratings_and_updates AS (
    SELECT userid, movieid, rating, rated_at, NULL::BIGINT AS update_id FROM ratings
    UNION ALL
    SELECT userid, movieid, rating, rated_at, update_id FROM distinct_updates
), export_lines AS (
    -- Each record of the export with its fields read as text, as integers and as decimals.
    SELECT *,
           list_transform(
               regexp_extract_all(raw_line || chr(10), '("[^"]*"|.*?)(::|\n)', 1),
               lambda field: nullif(regexp_replace(field, '^"([^"]*)"$', '\1'), '')) AS texts,
           list_transform(texts, lambda field: CASE
               WHEN regexp_full_match(field, '[+-]?[0-9]+')
               THEN try_cast(field AS BIGINT) END) AS integers,
           list_transform(texts, lambda field: CASE
               WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)|NaN')
               THEN try_cast(field AS FLOAT) END) AS decimals
    FROM (
        SELECT 'ratings' AS file, * FROM rating_lines
        UNION ALL SELECT 'movies', * FROM movie_lines
        UNION ALL SELECT 'users', * FROM user_lines)
    WHERE regexp_matches(raw_line, '\S')
), rating_records AS (
    SELECT line_no, raw_line,
           integers[1] AS userid, integers[2] AS movieid, decimals[3] AS rating,
           integers[4] AS rated_at,
           CASE WHEN len(texts) <> 4 THEN 'field_count'
                WHEN list_count(texts) > list_count([userid, movieid, rating, rated_at])
                THEN 'unreadable' END AS defect
    FROM export_lines
    WHERE file = 'ratings'
), movie_records AS (
    SELECT integers[1] AS movieid, texts[2] AS title, texts[3] AS genres
    FROM export_lines
    WHERE file = 'movies'
), enriched_movie_records AS (
    SELECT * FROM movie_records
    LEFT JOIN (
        SELECT movieid, max(rating) AS max_rating, min(rating) AS min_rating,
               avg(rating) AS avg_rating
        FROM rating_records
        GROUP BY movieid) USING (movieid)
), top_rating_records AS (
    SELECT userid, movieid, rating, rated_at, row_number() OVER (
        PARTITION BY userid
        ORDER BY rating DESC NULLS LAST, movieid NULLS LAST, rated_at NULLS LAST)::INTEGER AS rank
    FROM rating_records
    QUALIFY rank <= 3
)
