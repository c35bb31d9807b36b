WITH dp AS (SELECT DISTINCT * FROM pings), db AS (SELECT device, median(build) AS b FROM dp WHERE device IS NOT NULL GROUP BY 1)
SELECT user_id, median(db.b) AS Phone_Build_Median FROM dp LEFT JOIN db USING (device) WHERE user_id IS NOT NULL GROUP BY 1
