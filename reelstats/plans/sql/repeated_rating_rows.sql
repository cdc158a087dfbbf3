-- Ratings stored more than once, with copies and distinct arrivals.
SELECT user_id, movie_id, rating, ts, count(*) AS copies, count(DISTINCT ingest_time) AS arrivals
FROM ratings GROUP BY user_id, movie_id, rating, ts HAVING count(*) >= 2
