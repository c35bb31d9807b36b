WITH dp AS (SELECT DISTINCT * FROM pings), t AS (SELECT *, CASE WHEN hour(updatedAt) BETWEEN 7 AND 11 THEN 'Morning'
            WHEN hour(updatedAt) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(updatedAt) BETWEEN 17 AND 21 THEN 'Evening'
            ELSE 'Night' END AS p FROM dp),
u AS (SELECT DISTINCT user_id FROM dp WHERE user_id IS NOT NULL),
dc AS (SELECT device, count(*) FILTER (WHERE p = 'Afternoon') AS c_Afternoon, count(*) FILTER (WHERE p = 'Evening') AS c_Evening, count(*) FILTER (WHERE p = 'Morning') AS c_Morning, count(*) FILTER (WHERE p = 'Night') AS c_Night FROM t WHERE device IS NOT NULL GROUP BY 1),
r AS (SELECT user_id, sum(dc.c_Afternoon) AS s_Afternoon, sum(dc.c_Evening) AS s_Evening, sum(dc.c_Morning) AS s_Morning, sum(dc.c_Night) AS s_Night FROM dp JOIN dc USING (device) WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.user_id, CAST(coalesce(s_Afternoon, 0) AS BIGINT) AS Associated_Device_Afternoon_Count, CAST(coalesce(s_Evening, 0) AS BIGINT) AS Associated_Device_Evening_Count, CAST(coalesce(s_Morning, 0) AS BIGINT) AS Associated_Device_Morning_Count, CAST(coalesce(s_Night, 0) AS BIGINT) AS Associated_Device_Night_Count FROM u LEFT JOIN r USING (user_id)
