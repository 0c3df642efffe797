SELECT grouping(gender, age, occupation)::INTEGER AS rolled_up, gender, age, occupation,
       count(*) AS vote_count, count(DISTINCT userid) AS user_count, avg(rating) AS avg_rating
FROM votes LEFT JOIN user_profiles USING (userid)
GROUP BY CUBE (gender, age, occupation)
HAVING count(*) > 0
