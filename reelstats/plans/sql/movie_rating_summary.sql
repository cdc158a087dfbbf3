-- Count, sum, mean, extremes and distinct raters per movie id.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT movie_id, count(*) AS rating_count, sum(rating) AS rating_sum, sum(rating) / count(*) AS rating_mean,
       min(rating) AS min_rating, max(rating) AS max_rating, count(DISTINCT user_id) AS raters
FROM usable GROUP BY movie_id
