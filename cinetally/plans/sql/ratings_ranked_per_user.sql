SELECT * FROM ranked_ratings
