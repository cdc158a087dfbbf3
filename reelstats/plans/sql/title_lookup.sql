-- Rating counts per id with every catalog title of the id.
WITH counts AS (SELECT movie_id, count(*) AS rating_count FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, rating_count, title FROM counts JOIN movies USING (movie_id)
