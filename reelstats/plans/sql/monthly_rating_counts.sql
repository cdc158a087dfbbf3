-- Usable ratings and their sum per UTC calendar month, twelve rows.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), c AS (
    SELECT CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS month, count(*) AS n, sum(rating) AS s
    FROM usable WHERE ts IS NOT NULL GROUP BY 1
)
SELECT CAST(m.month AS INTEGER) AS month, coalesce(c.n, 0) AS rating_count, coalesce(c.s, 0.0) AS rating_sum
FROM (SELECT range AS month FROM range(1, 13)) m LEFT JOIN c ON c.month = m.month
