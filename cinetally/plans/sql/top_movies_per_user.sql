SELECT * FROM ranked_ratings WHERE rank <= 3
