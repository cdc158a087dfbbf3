-- Catalog rows of movies with at least one rating row.
SELECT movie_id, title, genres FROM movies WHERE movie_id IN (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL)
