WITH delayed AS (
    SELECT update_id, make_timestamp(epoch_us(received_at))::DATE AS received_date,
           CASE WHEN rated_at > 0 AND rated_at < 4102444800
                THEN floor(epoch_us(received_at) / 1000000) - rated_at END AS delay
    FROM rating_updates
)
SELECT received_date, count(DISTINCT update_id) AS updates, count(*) - updates AS redeliveries,
       count(DISTINCT update_id) FILTER (delay < 0) AS early,
       count(DISTINCT update_id) FILTER (delay >= 0 AND delay <= 3600) AS within_hour,
       count(DISTINCT update_id) FILTER (delay > 3600 AND delay <= 86400) AS within_day,
       count(DISTINCT update_id) FILTER (delay > 86400) AS late,
       count(DISTINCT update_id) FILTER (delay IS NULL) AS undated
FROM delayed
GROUP BY received_date
