-- Ratings per UTC hour of ts, counting rows that arrive at most a day after the hour ends.
WITH h AS (
    SELECT CAST(floor(ts / 3600) AS BIGINT) * 3600 AS hour, ingest_time FROM ratings WHERE ts IS NOT NULL
)
SELECT to_timestamp(hour) AS window_start, count(*) AS rating_count
FROM h WHERE epoch_us(ingest_time) <= (hour + 3600 + 86400) * 1000000 GROUP BY hour
