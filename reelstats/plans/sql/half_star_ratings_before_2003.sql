-- Per UTC month before February 2003: on-scale usable ratings and how many are half stars.
WITH r AS (
    SELECT * FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
      AND ts IS NOT NULL AND ts < 1043884800
      AND rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2
)
SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS month,
       count(*) AS ratings, count(*) FILTER (WHERE floor(rating) <> rating) AS half_stars
FROM r GROUP BY 1, 2
