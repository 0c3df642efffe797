SELECT line_no, raw_line,
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN list_count([userid, movieid, rating, rated_at]) < 4 THEN 'missing'
            WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'not_whole_star' END AS reason
FROM rating_records
WHERE reason IS NOT NULL
