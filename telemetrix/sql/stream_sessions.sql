WITH dp AS (SELECT DISTINCT * FROM pings), o AS (
  SELECT user_id, updatedAt, _id, lag(updatedAt) OVER (PARTITION BY user_id ORDER BY updatedAt, _id) AS prev FROM dp WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, updatedAt) >= 1801000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY updatedAt, _id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM o)
SELECT user_id, min(updatedAt) AS session_start, max(updatedAt) AS session_end, count(*) AS n_pings FROM s GROUP BY user_id, sn
