SELECT * FROM rating_stats
