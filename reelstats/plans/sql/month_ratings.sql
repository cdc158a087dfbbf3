-- Ratings given in December of any year (UTC).
SELECT user_id, movie_id, rating, ts, ingest_time FROM ratings WHERE month(make_timestamp(ts * 1000000)) = 12
