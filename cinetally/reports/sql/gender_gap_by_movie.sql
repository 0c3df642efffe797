WITH per_gender AS (
    SELECT movieid, gender, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance
    FROM votes JOIN user_profiles USING (userid)
    GROUP BY movieid, gender
    HAVING n >= 10
)
SELECT movieid, f.n AS f_count, f.mean AS f_avg, m.n AS m_count, m.mean AS m_avg,
       f.mean - m.mean AS gap, sqrt(f.variance / f.n + m.variance / m.n) AS gap_error
FROM per_gender f JOIN per_gender m USING (movieid)
WHERE f.gender = 'F' AND m.gender = 'M'
