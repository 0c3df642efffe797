SELECT userid, movieid, rating, rated_at FROM rating_records
