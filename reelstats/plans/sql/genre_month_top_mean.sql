-- The 10 romance groups with the highest December (UTC) mean rating among those with 5 or more.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
g AS (
    SELECT movie_id, m.title, sum(r.rating) AS rating_sum, count(*) AS rating_count
    FROM movies m JOIN usable r USING (movie_id)
    WHERE contains(m.genres, 'Romance') AND month(make_timestamp(r.ts * 1000000)) = 12
    GROUP BY movie_id, m.title
    HAVING count(*) >= 5
), ranked AS (
    SELECT movie_id, title, rating_sum / rating_count AS rating_mean, rating_count FROM g
)
SELECT CAST(row_number() OVER (ORDER BY rating_mean DESC, rating_count DESC, movie_id, title NULLS FIRST) AS INTEGER) AS rank,
       movie_id, title, rating_mean, rating_count
FROM ranked ORDER BY rating_mean DESC, rating_count DESC, movie_id, title NULLS FIRST LIMIT 10
