-- Rows per arrival-delay band.
WITH d AS (
    SELECT CASE
        WHEN ts IS NULL THEN 'unknown'
        WHEN epoch_us(ingest_time) - ts * 1000000 < 0 THEN 'negative'
        WHEN epoch_us(ingest_time) - ts * 1000000 < 3600000000 THEN 'under_1h'
        WHEN epoch_us(ingest_time) - ts * 1000000 < 86400000000 THEN 'under_1d'
        WHEN epoch_us(ingest_time) - ts * 1000000 < 2592000000000 THEN 'under_30d'
        ELSE 'over_30d' END AS band
    FROM ratings
)
SELECT band, count(*) AS row_count FROM d GROUP BY band
