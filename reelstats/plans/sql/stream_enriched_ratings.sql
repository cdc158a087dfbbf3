-- Every rating with each catalog row of its movie, plus its arrival time.
SELECT movie_id, m.title, m.genres, r.user_id, r.rating, r.ts, r.ingest_time FROM movies m JOIN ratings r USING (movie_id)
