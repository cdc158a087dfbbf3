-- Per UTC year, the three catalog groups with the most December ratings.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), g AS (
    SELECT CAST(year(make_timestamp(r.ts * 1000000)) AS INTEGER) AS year, movie_id, m.title, count(*) AS rating_count
    FROM movies m JOIN usable r USING (movie_id)
    WHERE month(make_timestamp(r.ts * 1000000)) = 12
    GROUP BY 1, movie_id, m.title
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY rating_count DESC, movie_id, title NULLS FIRST) AS rank FROM g
)
SELECT year, CAST(rank AS INTEGER) AS rank, movie_id, title, rating_count FROM ranked WHERE rank <= 3
