-- Every catalog group rated in December, by its number of December ratings.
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
), rating_fields AS (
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
), ratings_v AS (
    SELECT user_id, movie_id, rating FROM parsed_ratings
    WHERE n >= 3 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
), timed_v AS (
    SELECT user_id, movie_id, rating, ts, CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS month
    FROM parsed_ratings
    WHERE n >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
)
SELECT title, count(*) AS rating_count
FROM movies_v JOIN timed_v USING (movie_id)
WHERE month = 12
GROUP BY movie_id, title
ORDER BY rating_count DESC, movie_id, title NULLS FIRST
