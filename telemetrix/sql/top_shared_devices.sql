WITH dp AS (SELECT DISTINCT * FROM pings), d AS (SELECT device, count(DISTINCT user_id) AS n_users, count(*) AS n_pings FROM dp WHERE device IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n_users DESC, device ASC) AS INTEGER) AS rank, device, n_users, n_pings FROM d) WHERE rank <= 100
