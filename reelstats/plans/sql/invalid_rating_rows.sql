-- Rating rows with the first reason a job cannot use or should distrust them.
WITH r AS (
    SELECT *, CASE
        WHEN movie_id IS NULL THEN 'null_movie'
        WHEN rating IS NULL THEN 'null_rating'
        WHEN isnan(rating) THEN 'nan_rating'
        WHEN rating < 0.5 OR rating > 5.0 THEN 'off_scale'
        WHEN floor(rating * 2) <> rating * 2 THEN 'off_step'
        WHEN ts IS NULL THEN 'null_ts'
        WHEN ts < 946684800 OR ts >= 1798761600 THEN 'ts_outside_span'
    END AS reason FROM ratings
)
SELECT user_id, movie_id, rating, ts, ingest_time, reason FROM r WHERE reason IS NOT NULL
