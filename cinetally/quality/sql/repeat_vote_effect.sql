SELECT movieid, vote_count, voter_count, avg_rating AS published_avg, vote_avg, latest_avg,
       avg_rating - latest_avg AS shift, vote_avg - latest_avg AS repeat_shift
FROM (
    SELECT movieid, count(*) AS vote_count, avg(rating) AS vote_avg
    FROM votes
    WHERE userid IS NOT NULL
    GROUP BY movieid)
JOIN (
    SELECT movieid, count(*) AS voter_count, avg(rating) AS latest_avg
    FROM latest_votes
    GROUP BY movieid) USING (movieid)
JOIN rating_stats USING (movieid)
WHERE vote_count > voter_count
