WITH p AS (
  SELECT DISTINCT _id, user_id, device, updatedAt FROM pings WHERE user_id IS NOT NULL AND device IS NOT NULL),
s AS (
  SELECT *, CAST(lag(user_id) OVER (PARTITION BY device ORDER BY updatedAt, _id) IS DISTINCT FROM user_id AS INTEGER) AS starts
  FROM p),
n AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY device ORDER BY updatedAt, _id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS stint_no
  FROM s),
g AS (
  SELECT device, stint_no, user_id, min(updatedAt) AS first_ping, max(updatedAt) AS last_ping, count(*) AS n_pings
  FROM n GROUP BY device, stint_no, user_id)
SELECT *, stint_no > min(stint_no) OVER (PARTITION BY device, user_id) AS "returning" FROM g
