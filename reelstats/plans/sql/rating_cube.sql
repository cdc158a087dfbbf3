-- Ratings by genre, year and month; null stands for all.
WITH names AS (
    SELECT movie_id, CAST(NULL AS VARCHAR) AS genre FROM movies
    UNION
    SELECT movie_id, name FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM movies) WHERE name <> ''
), r AS (
    SELECT genre, year(t)::INT AS y, month(t)::INT AS m, rating, user_id
    FROM (SELECT *, to_timestamp(ts) AT TIME ZONE 'UTC' AS t FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
    JOIN names USING (movie_id)
)
SELECT genre, y, m, count(*), sum(rating), count(DISTINCT user_id)
FROM r GROUP BY GROUPING SETS ((genre, y, m), (genre, y), (genre, m), (genre))
