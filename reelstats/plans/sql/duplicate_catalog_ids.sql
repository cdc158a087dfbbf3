-- Catalog ids stored on several rows and their number of versions.
SELECT movie_id, count(*) AS row_count, count(DISTINCT {'title': title, 'genres': genres}) AS versions
FROM movies GROUP BY movie_id HAVING count(*) >= 2
