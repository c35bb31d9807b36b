WITH dp AS (SELECT DISTINCT * FROM pings)
SELECT user_id, device, count(*) AS n_pings FROM dp WHERE user_id IS NOT NULL AND device IS NOT NULL GROUP BY 1, 2
