-- The 25 movie ids with the most rating rows, ties to the lower id.
WITH c AS (SELECT movie_id, count(*) AS rating_count FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS rank, movie_id, rating_count
FROM c ORDER BY rating_count DESC, movie_id LIMIT 25
