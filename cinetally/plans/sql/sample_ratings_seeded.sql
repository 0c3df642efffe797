SELECT row_number() OVER (
           ORDER BY md5(concat_ws(':', 42, userid, movieid, rated_at)), rating NULLS LAST,
                    userid NULLS LAST, movieid NULLS LAST, rated_at NULLS LAST
       )::INTEGER AS sample_no, *
FROM ratings
QUALIFY sample_no <= 10
