-- Distinct titles and ids of comedies with a usable rating of 3 or more.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT count(DISTINCT title) AS good_titles, count(DISTINCT movie_id) AS good_movies
FROM movies WHERE contains(genres, 'Comedy') AND movie_id IN (SELECT movie_id FROM usable WHERE rating >= 3)
