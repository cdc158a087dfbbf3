-- Titles stored under two or more ids, with the ids ascending.
SELECT title, count(DISTINCT movie_id) AS id_count, list_sort(list(DISTINCT movie_id)) AS ids
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT movie_id) >= 2
