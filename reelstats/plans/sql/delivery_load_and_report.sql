-- The 25 most rated movies before and after the deliveries.
WITH rating_fields AS (
    SELECT value, f,
           coalesce(list_max(list_transform(generate_series(1, len(f)), lambda i: CASE WHEN f[i] <> '' THEN i ELSE 0 END)), 0) AS n
    FROM (SELECT value, string_split(value, '::') AS f FROM rating_lines)
), parsed_ratings AS (
    SELECT value, n,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS user_id,
           CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS movie_id,
           CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(f[4], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS ts
    FROM rating_fields
), timed_v AS (
    SELECT CAST(user_id AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id, rating, ts FROM parsed_ratings
    WHERE n >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
), movie_fields AS (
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
), merged AS (
    SELECT movie_id, title FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM delivered)
    UNION ALL
    SELECT movie_id, title FROM delivered
), log AS (SELECT movie_id FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
before AS (
    SELECT movie_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place FROM log
    WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY 1
), after AS (
    SELECT movie_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
    FROM (FROM log UNION ALL SELECT movie_id FROM timed_v)
    WHERE movie_id IN (SELECT movie_id FROM merged) GROUP BY 1
)
SELECT movie_id, (SELECT min(title) FROM merged m WHERE m.movie_id = x.movie_id), b.place, a.place, coalesce(b.n, 0), coalesce(a.n, 0)
FROM (SELECT movie_id FROM before UNION SELECT movie_id FROM after) x
LEFT JOIN before b USING (movie_id) LEFT JOIN after a USING (movie_id)
WHERE b.place <= 25 OR a.place <= 25
