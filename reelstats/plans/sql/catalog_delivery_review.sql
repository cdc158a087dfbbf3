-- Distinct versions, titles and genres of each delivered movie, before and after.
WITH movie_fields AS (
    SELECT value, f,
           coalesce(list_max(list_transform(generate_series(1, len(f)), lambda i: CASE WHEN f[i] <> '' THEN i ELSE 0 END)), 0) AS n
    FROM (SELECT value, string_split(value, '::') AS f FROM movie_lines)
), parsed_movies AS (
    SELECT value, n,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS movie_id,
           f[2] AS title, f[3] AS genres
    FROM movie_fields
), movies_v AS (
    SELECT movie_id, title, genres FROM parsed_movies WHERE n >= 3 AND movie_id IS NOT NULL
), delivered AS (
    SELECT DISTINCT CAST(movie_id AS BIGINT) AS movie_id, title, genres FROM movies_v
), old AS (SELECT * FROM movies WHERE movie_id IN (SELECT movie_id FROM delivered)),
rated AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY 1),
-- A struct keeps a null as a value of its own.
sets AS (
    SELECT movie_id,
        coalesce(a.pairs, []) AS old_pairs, b.pairs AS new_pairs,
        coalesce(a.titles, []) AS old_titles, b.titles AS new_titles,
        coalesce(a.genres, []) AS old_genres, b.genres AS new_genres
    FROM (
        SELECT movie_id, list_sort(list(DISTINCT {'t': title, 'g': genres})) AS pairs, list_sort(list(DISTINCT {'t': title})) AS titles,
            list_sort(list(DISTINCT {'g': genres})) AS genres
        FROM delivered GROUP BY 1
    ) b LEFT JOIN (
        SELECT movie_id, list_sort(list(DISTINCT {'t': title, 'g': genres})) AS pairs, list_sort(list(DISTINCT {'t': title})) AS titles,
            list_sort(list(DISTINCT {'g': genres})) AS genres
        FROM old GROUP BY 1
    ) a USING (movie_id)
)
SELECT movie_id, CASE WHEN len(old_pairs) = 0 THEN 'new' WHEN old_pairs = new_pairs THEN 'same' ELSE 'changed' END,
    len(old_pairs), len(new_pairs), old_titles <> new_titles, old_genres <> new_genres, coalesce(n, 0)
FROM sets LEFT JOIN rated USING (movie_id)
