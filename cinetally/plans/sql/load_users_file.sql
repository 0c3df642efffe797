SELECT integers[1] AS userid, texts[2] AS gender, try_cast(integers[3] AS INTEGER) AS age,
       try_cast(integers[4] AS INTEGER) AS occupation, texts[5] AS zip_code
FROM export_lines
WHERE file = 'users'
