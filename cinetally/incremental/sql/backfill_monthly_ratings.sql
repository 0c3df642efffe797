SELECT CASE WHEN rated_at > 0 AND rated_at < 4102444800
            THEN strftime(make_timestamp(rated_at * 1000000), '%Y-%m')
            ELSE 'unknown' END AS rating_month,
       count(*) AS row_count, count(update_id) AS added_rows, count(DISTINCT userid) AS user_count
FROM ratings_and_updates
GROUP BY rating_month
