-- One row per catalog row and rating row of equal movie id.
SELECT movie_id, m.title, m.genres, r.user_id, r.rating, r.ts FROM movies m JOIN ratings r USING (movie_id)
