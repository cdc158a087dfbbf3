-- Catalog store after upserting the catalog delivery.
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
)
SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM delivered)
UNION ALL
SELECT movie_id, title, genres FROM delivered
