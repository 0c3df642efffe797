SELECT DISTINCT movieid, strftime(rating_date, '%Y-%m') AS rating_month,
       count(*) OVER this_month AS month_votes, avg(rating) OVER this_month AS month_avg,
       count(*) OVER so_far AS vote_count, max(rating) OVER so_far AS max_rating,
       min(rating) OVER so_far AS min_rating, avg(rating) OVER so_far AS avg_rating
FROM timed_ratings
WHERE movieid IS NOT NULL AND rating BETWEEN 1 AND 5
WINDOW this_month AS (PARTITION BY movieid, date_trunc('month', rating_date)),
       so_far AS (PARTITION BY movieid ORDER BY date_trunc('month', rating_date))
