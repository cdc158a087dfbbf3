-- Per UTC calendar month of the rating instant: usable ratings that had arrived when the month
-- was reported (start of the next month plus one day) and those that came later.
WITH u AS (
    SELECT rating, epoch_us(ingest_time) AS in_us, make_timestamp(ts * 1000000) AS t
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
      AND ts BETWEEN -62135596800 + 172800 AND 253402300799 - 172800
), c AS (
    SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, rating,
           in_us - (epoch_us(date_trunc('month', t) + INTERVAL 1 MONTH) + 86400000000) AS late_us
    FROM u
)
SELECT year, month,
       count(*) FILTER (WHERE late_us <= 0) AS reported_count,
       count(*) FILTER (WHERE late_us > 0) AS late_count,
       count(*) AS final_count,
       (count(*) FILTER (WHERE late_us > 0)) / count(*) AS late_share,
       avg(rating) FILTER (WHERE late_us <= 0) AS reported_mean,
       avg(rating) AS final_mean,
       max(late_us) FILTER (WHERE late_us > 0) / 86400000000.0 AS max_late_days
FROM c GROUP BY year, month
