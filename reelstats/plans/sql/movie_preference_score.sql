-- Share of a rater's other movies that they rated lower, equal ones half, averaged per movie.
WITH distinct_ratings AS (
    SELECT user_id, movie_id, rating, ts, min(ingest_time) AS ingest_time FROM ratings
    WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND floor(rating * 2) = rating * 2
        AND ts >= 946684800 AND ts < 1798761600
    GROUP BY 1, 2, 3, 4
), clean AS (
    SELECT * FROM distinct_ratings
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, ingest_time DESC, rating DESC) = 1
)
SELECT movie_id, count(*), avg(preference) FROM (
    SELECT a.user_id, a.movie_id, avg(CASE WHEN b.rating < a.rating THEN 1 WHEN b.rating = a.rating THEN 0.5 ELSE 0 END) AS preference
    FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2
) GROUP BY 1
