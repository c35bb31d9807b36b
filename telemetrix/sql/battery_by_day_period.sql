WITH dp AS (SELECT DISTINCT * FROM pings), t AS (SELECT *, CASE WHEN hour(updatedAt) BETWEEN 7 AND 11 THEN 'Morning'
            WHEN hour(updatedAt) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(updatedAt) BETWEEN 17 AND 21 THEN 'Evening'
            ELSE 'Night' END AS p FROM dp WHERE user_id IS NOT NULL),
u AS (SELECT DISTINCT user_id FROM t),
own AS (SELECT user_id, p, median(battery) AS m FROM t WHERE battery IS NOT NULL GROUP BY 1, 2),
e AS (SELECT DISTINCT user_id, device FROM t WHERE device IS NOT NULL),
per AS (SELECT * FROM u, (VALUES ('Afternoon'), ('Evening'), ('Morning'), ('Night')) v(p)),
peers AS (SELECT DISTINCT a.user_id, b.user_id AS peer FROM e a JOIN e b ON a.device = b.device AND a.user_id <> b.user_id),
fill AS (SELECT peers.user_id, own.p, median(own.m) AS f FROM peers JOIN own ON own.user_id = peers.peer GROUP BY 1, 2),
v AS (SELECT per.user_id, per.p, coalesce(own.m, fill.f, 0.0) AS val FROM per
      LEFT JOIN own ON own.user_id = per.user_id AND own.p = per.p
      LEFT JOIN fill ON fill.user_id = per.user_id AND fill.p = per.p)
SELECT user_id, max(val) FILTER (WHERE p = 'Afternoon') AS Afternoon_Battery, max(val) FILTER (WHERE p = 'Evening') AS Evening_Battery, max(val) FILTER (WHERE p = 'Morning') AS Morning_Battery, max(val) FILTER (WHERE p = 'Night') AS Night_Battery FROM v GROUP BY 1
