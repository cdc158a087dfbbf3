-- Per-user sessions: ratings less than 1800 seconds apart share a session.
WITH t AS (
    SELECT user_id, ts, count(*) AS n FROM ratings WHERE ts IS NOT NULL GROUP BY user_id, ts
), g AS (
    SELECT user_id, ts, n,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < 1800 THEN 0 ELSE 1 END AS brk
    FROM t
), s AS (
    SELECT user_id, ts, n, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 1800) AS session_end, sum(n)::BIGINT AS rating_count
FROM s GROUP BY user_id, sid
