WITH dp AS (SELECT DISTINCT * FROM pings)
SELECT user_id, count(*) AS Total_Entries, count(DISTINCT strftime(updatedAt, '%H:%M')) AS total_timings FROM dp WHERE user_id IS NOT NULL GROUP BY 1
