WITH users AS (
    SELECT userid FROM ratings WHERE userid IS NOT NULL UNION SELECT userid FROM user_profiles
)
SELECT users.userid, p.userid IS NOT NULL AS has_profile, gender, age, occupation,
       count(rating) AS vote_count, count(DISTINCT movieid) AS movie_count,
       max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
FROM users
LEFT JOIN user_profiles p ON p.userid = users.userid
LEFT JOIN votes ON votes.userid = users.userid
GROUP BY ALL
