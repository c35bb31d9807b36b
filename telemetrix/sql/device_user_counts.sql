WITH dp AS (SELECT DISTINCT * FROM pings)
SELECT device, count(DISTINCT user_id) AS n_users, count(*) AS n_pings FROM dp WHERE device IS NOT NULL GROUP BY 1
