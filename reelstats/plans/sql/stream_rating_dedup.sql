-- Each distinct rating once, with its earliest arrival time.
SELECT user_id, movie_id, rating, ts, min(ingest_time) AS ingest_time FROM ratings GROUP BY user_id, movie_id, rating, ts
