SELECT movieid, title, genres FROM movie_records
