-- (movie_id,title) text lines of the catalog.
SELECT '(' || CAST(movie_id AS VARCHAR) || ',' || coalesce(title, 'null') || ')' AS value FROM movies
