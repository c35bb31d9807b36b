WITH dp AS (SELECT DISTINCT * FROM pings), t AS (SELECT *, CASE WHEN hour(updatedAt) BETWEEN 7 AND 11 THEN 'Morning'
            WHEN hour(updatedAt) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(updatedAt) BETWEEN 17 AND 21 THEN 'Evening'
            ELSE 'Night' END AS p FROM dp)
SELECT user_id, count(*) FILTER (WHERE p = 'Afternoon') AS Associated_User_Afternoon_Count,
       count(*) FILTER (WHERE p = 'Evening') AS Associated_User_Evening_Count,
       count(*) FILTER (WHERE p = 'Morning') AS Associated_User_Morning_Count,
       count(*) FILTER (WHERE p = 'Night') AS Associated_User_Night_Count
FROM t WHERE user_id IS NOT NULL GROUP BY user_id
