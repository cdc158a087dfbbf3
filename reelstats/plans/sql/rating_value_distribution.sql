-- Rows per distinct rating value (null and NaN included), on the half-step scale or not.
SELECT rating, count(*) AS rating_count,
       coalesce(NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2, false) AS on_scale
FROM ratings GROUP BY rating
