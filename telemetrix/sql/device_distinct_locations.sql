WITH dp AS (SELECT DISTINCT * FROM pings),
g AS (SELECT *, round_even((round_even(latitude * 10000.0, 0) / 10000.0) * 1000.0, 0) AS lk, round_even((round_even(longitude * 10000.0, 0) / 10000.0) * 1000.0, 0) AS ok FROM dp),
mlat AS (
  SELECT device, v AS mlat_v FROM (
    SELECT device, v, row_number() OVER (PARTITION BY device ORDER BY n DESC, v ASC) AS rn FROM (
      SELECT device, lk AS v, count(*) AS n FROM g
      WHERE device IS NOT NULL AND lk IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1),
mlon AS (
  SELECT device, v AS mlon_v FROM (
    SELECT device, v, row_number() OVER (PARTITION BY device ORDER BY n DESC, v ASC) AS rn FROM (
      SELECT device, ok AS v, count(*) AS n FROM g
      WHERE device IS NOT NULL AND ok IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1),
loc AS (
  SELECT g._id, g.user_id, g.device, coalesce(g.lk, mlat.mlat_v) / 1000.0 AS latitude,
         coalesce(g.ok, mlon.mlon_v) / 1000.0 AS longitude
  FROM g LEFT JOIN mlat USING (device) LEFT JOIN mlon USING (device)
  WHERE coalesce(g.lk, mlat.mlat_v) IS NOT NULL AND coalesce(g.ok, mlon.mlon_v) IS NOT NULL),
u AS (SELECT DISTINCT device FROM dp WHERE device IS NOT NULL),
c AS (SELECT device, count(*) AS n FROM (SELECT DISTINCT device, latitude, longitude FROM loc WHERE device IS NOT NULL) GROUP BY 1)
SELECT u.device, coalesce(c.n, 0) AS device_different_locations_visited FROM u LEFT JOIN c USING (device)
