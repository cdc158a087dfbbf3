-- Usable ratings and distinct raters per UTC year and month.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS month,
       count(*) AS rating_count, count(DISTINCT user_id) AS raters
FROM usable WHERE ts IS NOT NULL GROUP BY 1, 2
