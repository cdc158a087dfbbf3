-- Distinct raters per movie and day, and over the 28 calendar days before.
WITH daily AS (
    SELECT movie_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT user_id) AS raters
    FROM ratings WHERE movie_id IS NOT NULL AND ts >= 946684800 AND ts < 1798761600 GROUP BY 1, 2
), level AS (
    SELECT a.movie_id, a.day, a.raters, coalesce(sum(b.raters), 0)::BIGINT AS previous
    FROM daily a LEFT JOIN daily b ON a.movie_id = b.movie_id AND b.day < a.day AND b.day >= a.day - 28
    GROUP BY 1, 2, 3
)
SELECT *, raters >= 5 AND 28 * raters >= 3 * previous FROM level
