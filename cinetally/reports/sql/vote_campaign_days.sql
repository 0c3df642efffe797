WITH daily AS (
    SELECT movieid, rating_date, count(DISTINCT userid) AS raters,
           count(DISTINCT userid) FILTER (rating IN (1, 5)) AS extreme_raters
    FROM timed_ratings
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
), busy AS (
    SELECT d.movieid, d.rating_date, d.raters, coalesce(sum(p.raters), 0)::BIGINT AS prior_raters,
           d.extreme_raters
    FROM daily d
    LEFT JOIN daily p ON p.movieid = d.movieid AND d.rating_date - p.rating_date BETWEEN 1 AND 28
    WHERE d.raters >= 20
    GROUP BY ALL
)
SELECT * FROM busy WHERE 28 * raters >= 5 * prior_raters
