WITH dp AS (SELECT DISTINCT * FROM pings), u AS (SELECT DISTINCT user_id FROM dp WHERE user_id IS NOT NULL),
nu AS (SELECT device, count(DISTINCT user_id) AS n FROM dp WHERE device IS NOT NULL GROUP BY 1),
r AS (SELECT user_id, sum(nu.n) AS s FROM dp JOIN nu USING (device) WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.user_id, CAST(coalesce(r.s, 0) AS BIGINT) AS associated_users FROM u LEFT JOIN r USING (user_id)
