WITH decoded AS (
    SELECT array_to_string(list_transform(
        regexp_extract_all(hex(raw_line), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), '')
        AS line
    FROM legacy_movie_lines
), cut AS (
    SELECT string_split(line, '::') AS fields FROM decoded WHERE regexp_matches(line, '\S')
)
SELECT CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+')
            THEN try_cast(fields[1] AS BIGINT) END AS movieid,
       nullif(fields[2], '') AS title,
       nullif(fields[3], '') AS genres,
       len(fields) <> 3 OR (fields[1] <> '' AND movieid IS NULL) AS malformed
FROM cut
