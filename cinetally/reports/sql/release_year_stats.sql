WITH years AS (
    SELECT movieid,
           min(try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER)) AS release_year
    FROM movies
    WHERE movieid IS NOT NULL
    GROUP BY movieid
), per_movie AS (
    SELECT release_year, movieid, count(rating) AS movie_votes, sum(rating) AS stars
    FROM years LEFT JOIN votes USING (movieid)
    GROUP BY release_year, movieid
)
SELECT release_year, count(*) AS movie_count, sum(movie_votes)::BIGINT AS vote_count,
       sum(stars) / vote_count AS avg_rating,
       first(movieid ORDER BY movie_votes DESC, movieid) FILTER (movie_votes > 0)
           AS most_rated_movieid
FROM per_movie
GROUP BY release_year
