-- Ratings of 3 or more; null and NaN never pass.
SELECT user_id, movie_id, rating, ts, ingest_time FROM ratings WHERE rating >= 3 AND NOT isnan(rating)
