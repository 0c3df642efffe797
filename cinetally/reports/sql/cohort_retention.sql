WITH cohorts AS (
    SELECT userid, date_trunc('month', min(rating_date)) AS first_month,
           count(*) OVER (PARTITION BY date_trunc('month', min(rating_date))) AS cohort_size
    FROM timed_ratings
    WHERE userid IS NOT NULL
    GROUP BY userid
), counted AS (
    SELECT strftime(first_month, '%Y-%m') AS cohort_month,
           date_diff('month', first_month, rating_date)::INTEGER AS months_since,
           count(DISTINCT userid) AS active_users, cohort_size
    FROM timed_ratings JOIN cohorts USING (userid)
    GROUP BY ALL
)
SELECT *, active_users / cohort_size AS retention FROM counted
