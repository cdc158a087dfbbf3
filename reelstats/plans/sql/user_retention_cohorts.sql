-- Users by the month of their first rating, and how many of them rated in each later month.
WITH r AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', to_timestamp(ts) AT TIME ZONE 'UTC') AS DATE) AS month
    FROM ratings WHERE ts >= 946684800 AND ts < 1798761600
), first AS (SELECT user_id, min(month) AS cohort FROM r GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS users FROM first GROUP BY 1),
grid AS (
    SELECT cohort, users, CAST(unnest(generate_series(cohort::TIMESTAMP, (SELECT max(month) FROM r)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes
)
SELECT cohort, datediff('month', cohort, month)::INT, users, n, n / users
FROM (
    SELECT g.cohort, g.month, g.users, count(a.user_id) AS n
    FROM grid g LEFT JOIN (SELECT * FROM r JOIN first USING (user_id)) a ON a.cohort = g.cohort AND a.month = g.month
    GROUP BY ALL
)
