-- Ratings whose non-null movie id has no catalog row.
SELECT user_id, movie_id, rating, ts, ingest_time FROM ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
