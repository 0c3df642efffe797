WITH dated AS (
    SELECT NULL::DATE AS feed_date, userid, movieid, rating FROM ratings
    UNION ALL
    SELECT DATE '1970-01-01' + floor(received_second / 86400)::INTEGER, userid, movieid, rating
    FROM distinct_updates
), mentions (feed_date, dimension, category) AS (
    SELECT feed_date, 'stars', CASE WHEN rating IN (1, 2, 3, 4, 5) THEN rating::INTEGER::VARCHAR END
    FROM dated
    UNION ALL
    SELECT feed_date, 'age', age::VARCHAR FROM dated LEFT JOIN user_profiles USING (userid)
    UNION ALL
    SELECT feed_date, 'genre', genre FROM dated LEFT JOIN movie_genres USING (movieid)
), counted AS (
    SELECT *, count(*) AS mention_count FROM mentions GROUP BY ALL
), shares AS (
    SELECT *, mention_count / sum(mention_count) OVER (PARTITION BY feed_date, dimension) AS share
    FROM counted
), compared AS (
    SELECT d.feed_date, dimension, category,
           coalesce(max(mention_count) FILTER (s.feed_date IS NOT NULL), 0) AS mention_count,
           coalesce(max(share) FILTER (s.feed_date IS NOT NULL), 0) AS feed_share,
           coalesce(max(share) FILTER (s.feed_date IS NULL), 0) AS history_share
    FROM (SELECT DISTINCT feed_date FROM dated WHERE feed_date IS NOT NULL) d
    JOIN shares s ON s.feed_date = d.feed_date OR s.feed_date IS NULL
    GROUP BY ALL
)
SELECT *, sum(abs(feed_share - history_share)) OVER (PARTITION BY feed_date, dimension) / 2 AS drift
FROM compared
