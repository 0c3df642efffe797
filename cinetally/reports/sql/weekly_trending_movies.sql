WITH weeks AS (
    SELECT movieid, date_trunc('week', rating_date)::DATE AS week_start,
           count(DISTINCT userid) AS raters
    FROM timed_ratings
    WHERE userid IS NOT NULL AND movieid IS NOT NULL
    GROUP BY ALL
), growth AS (
    SELECT w.*, coalesce(p.raters, 0) AS prior_raters, w.raters - prior_raters AS gain
    FROM weeks w LEFT JOIN weeks p ON p.movieid = w.movieid AND p.week_start = w.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movieid)::INTEGER AS rank,
       movieid, raters, prior_raters, gain
FROM growth
WHERE gain > 0
QUALIFY rank <= 10
