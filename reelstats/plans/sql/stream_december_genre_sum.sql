-- December (UTC) rating sums of every romance (movie_id, title) group.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT movie_id, m.title, sum(r.rating) AS rating_sum
FROM movies m JOIN usable r USING (movie_id)
WHERE contains(m.genres, 'Romance') AND month(make_timestamp(r.ts * 1000000)) = 12
GROUP BY movie_id, m.title
