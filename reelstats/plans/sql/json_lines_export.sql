-- The catalog as written to JSON Lines and read back: the same rows.
SELECT movie_id, title, genres FROM movies
