WITH dp AS (SELECT DISTINCT * FROM pings), t AS (SELECT *, CASE WHEN hour(updatedAt) BETWEEN 7 AND 11 THEN 'Morning'
            WHEN hour(updatedAt) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(updatedAt) BETWEEN 17 AND 21 THEN 'Evening'
            ELSE 'Night' END AS p FROM dp)
SELECT device, count(*) FILTER (WHERE p = 'Afternoon') AS Device_Afternoon_Count,
       count(*) FILTER (WHERE p = 'Evening') AS Device_Evening_Count,
       count(*) FILTER (WHERE p = 'Morning') AS Device_Morning_Count,
       count(*) FILTER (WHERE p = 'Night') AS Device_Night_Count
FROM t WHERE device IS NOT NULL GROUP BY device
