-- Every rating with the UTC calendar year and month of ts.
SELECT user_id, movie_id, ts,
       CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS month
FROM ratings
