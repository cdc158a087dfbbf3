-- Every rated catalog group by its non-null rating count, with positions.
WITH g AS (
    SELECT movie_id, m.title, count(r.rating) AS rating_count FROM movies m JOIN ratings r USING (movie_id) GROUP BY movie_id, m.title
)
SELECT row_number() OVER (ORDER BY rating_count DESC, movie_id, title NULLS FIRST) AS pos, movie_id, title, rating_count FROM g
