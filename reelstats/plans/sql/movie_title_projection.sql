-- Catalog reduced to id and title.
SELECT movie_id, title FROM movies
