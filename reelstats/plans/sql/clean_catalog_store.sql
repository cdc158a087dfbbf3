-- One row per movie with title, release year and genre names.
WITH names AS (
    SELECT DISTINCT movie_id, trim(name, ' ') AS name FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM movies)
    WHERE trim(name, ' ') NOT IN ('', '(no genres listed)')
), spelling AS (
    SELECT lower(name) AS folded, name AS spelled FROM names GROUP BY lower(name), name
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY count(*) DESC, name) = 1
), genres AS (
    SELECT movie_id, list_sort(list(DISTINCT spelled)) AS genres FROM names JOIN spelling ON lower(name) = folded GROUP BY 1
), about AS (
    SELECT movie_id, min(nullif(trim(title, ' '), '')) AS title, count(DISTINCT {'t': title, 'g': genres}) AS versions FROM movies GROUP BY 1
)
SELECT movie_id, title, TRY_CAST(regexp_extract(right(title, 6), '^\(([0-9]{4})\)$', 1) AS INT), coalesce(genres, []), versions
FROM about LEFT JOIN genres USING (movie_id)
