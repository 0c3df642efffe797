SELECT userid, movieid, rating, rated_at, if(defect IS NULL, NULL, raw_line) AS bad_line
FROM rating_records
