-- Usable ratings per movie id and UTC calendar month.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT movie_id, CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS month, count(*) AS rating_count
FROM usable WHERE ts IS NOT NULL GROUP BY 1, 2
