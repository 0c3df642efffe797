-- Two names are one edit apart if they agree again right after their first difference.
WITH names AS (
    SELECT movieid, title[-5:-2]::INTEGER AS release_year, rtrim(title[:-7], ' ') AS name
    FROM normalized_titles
    WHERE regexp_matches(title, '(?s).\([0-9]{4}\)$')
), compared AS (
    SELECT a.movieid AS id_a, b.movieid AS id_b, a.release_year,
           a.name AS longer, b.name AS shorter,
           list_position(
               list_transform(range(1, length(a.name) + 1), lambda i: a.name[i] = b.name[i]),
               false) AS place
    FROM names a JOIN names b USING (release_year)
    WHERE a.name <> b.name AND length(a.name) - length(b.name) IN (0, 1)
)
SELECT DISTINCT least(id_a, id_b) AS movieid_a, greatest(id_a, id_b) AS movieid_b, release_year
FROM compared
WHERE longer[place + 1:] = shorter[place + 1 - length(longer) + length(shorter):]
