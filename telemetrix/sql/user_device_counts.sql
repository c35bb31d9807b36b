SELECT user_id, count(DISTINCT device) AS associated_devices FROM pings WHERE user_id IS NOT NULL GROUP BY 1
