-- The 10 romance groups with the highest December (UTC) rating sum.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), g AS (
    SELECT movie_id, m.title, sum(r.rating) AS rating_sum
    FROM movies m JOIN usable r USING (movie_id)
    WHERE contains(m.genres, 'Romance') AND month(make_timestamp(r.ts * 1000000)) = 12
    GROUP BY movie_id, m.title
)
SELECT CAST(row_number() OVER (ORDER BY rating_sum DESC, movie_id, title NULLS FIRST) AS INTEGER) AS rank, movie_id, title, rating_sum
FROM g ORDER BY rating_sum DESC, movie_id, title NULLS FIRST LIMIT 10
