WITH monthly AS (
    SELECT *, strftime(rating_date, '%Y-%m') AS rating_month,
           strftime(min(rating_date) OVER (PARTITION BY userid), '%Y-%m') AS first_month
    FROM timed_ratings
), counted AS (
    SELECT rating_month, count(*) AS rating_rows,
           avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
           count(DISTINCT userid) AS active_users,
           count(DISTINCT userid) FILTER (first_month = rating_month) AS new_users
    FROM monthly
    GROUP BY rating_month
)
SELECT *, (sum(new_users) OVER (ORDER BY rating_month))::BIGINT AS total_users FROM counted
