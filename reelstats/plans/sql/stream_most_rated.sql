-- Running rating count per movie id after the whole stream.
SELECT movie_id, count(*) AS rating_count FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
