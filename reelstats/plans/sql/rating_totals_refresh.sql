-- Ratings per movie and month, log and delivery counted in one go.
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
)
SELECT movie_id, year(t)::INT, month(t)::INT, count(*), sum(rating)
FROM (
    SELECT movie_id, rating, to_timestamp(ts) AT TIME ZONE 'UTC' AS t FROM (
        SELECT movie_id, rating, ts FROM ratings
        WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
        UNION ALL
        SELECT movie_id, rating, ts FROM timed_v
    )
)
GROUP BY 1, 2, 3
