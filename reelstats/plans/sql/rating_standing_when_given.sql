-- Each usable rating beside the ratings of its movie that had arrived before it was given.
WITH r AS (
    SELECT row_number() OVER () AS n, * FROM ratings
    WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)
SELECT any_value(a.user_id), any_value(a.movie_id), any_value(a.rating), any_value(a.ts), any_value(a.ingest_time),
    count(b.n), avg(b.rating)
FROM r a LEFT JOIN r b ON a.movie_id = b.movie_id AND epoch_us(b.ingest_time) < a.ts * 1000000
GROUP BY a.n
