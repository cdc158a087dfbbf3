-- Non-null rating values per catalog (movie_id, title) group.
SELECT movie_id, m.title, count(r.rating) AS rating_count FROM movies m JOIN ratings r USING (movie_id) GROUP BY movie_id, m.title
