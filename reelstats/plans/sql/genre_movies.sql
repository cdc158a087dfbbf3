-- Catalog rows whose genres contain 'Comedy' (case-sensitive substring).
SELECT movie_id, title, genres FROM movies WHERE contains(genres, 'Comedy')
