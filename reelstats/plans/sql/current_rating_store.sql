-- Each user's latest usable rating of each movie; copies count once.
WITH distinct_ratings AS (
    SELECT user_id, movie_id, rating, ts, min(ingest_time) AS ingest_time FROM ratings
    WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND floor(rating * 2) = rating * 2
        AND ts >= 946684800 AND ts < 1798761600
    GROUP BY 1, 2, 3, 4
)
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) FROM distinct_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, ingest_time DESC, rating DESC) = 1
