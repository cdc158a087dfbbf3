-- The 25 catalog groups with the most usable ratings.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), g AS (
    SELECT movie_id, m.title, count(*) AS rating_count FROM movies m JOIN usable r USING (movie_id) GROUP BY movie_id, m.title
)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id, title NULLS FIRST) AS INTEGER) AS rank, movie_id, title, rating_count
FROM g ORDER BY rating_count DESC, movie_id, title NULLS FIRST LIMIT 25
