WITH dp AS (SELECT DISTINCT * FROM pings)
SELECT _id, CASE WHEN hour(updatedAt) BETWEEN 7 AND 11 THEN 'Morning'
            WHEN hour(updatedAt) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(updatedAt) BETWEEN 17 AND 21 THEN 'Evening'
            ELSE 'Night' END AS day_period, strftime(updatedAt, '%H:%M') AS minute_of_day,
       CAST(hour(updatedAt) * 3600 + minute(updatedAt) * 60 + second(updatedAt) AS INTEGER) AS second_of_day
FROM dp
