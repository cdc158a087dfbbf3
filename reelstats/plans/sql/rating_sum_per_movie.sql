-- Sum and number of usable ratings per movie id.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT movie_id, sum(rating) AS rating_sum, count(*) AS rating_n FROM usable GROUP BY movie_id
