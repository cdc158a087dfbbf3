-- Every catalog group ranked by its usable December (UTC) ratings.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), g AS (
    SELECT movie_id, m.title, count(*) AS rating_count FROM movies m JOIN usable r USING (movie_id)
    WHERE month(make_timestamp(r.ts * 1000000)) = 12 GROUP BY movie_id, m.title
)
SELECT row_number() OVER (ORDER BY rating_count DESC, movie_id, title NULLS FIRST) AS pos, movie_id, title, rating_count FROM g
