-- Each non-null movie id of the rating log once.
SELECT DISTINCT movie_id FROM ratings WHERE movie_id IS NOT NULL
