SELECT _id, count(*) AS copies, count(DISTINCT pings) = 1 AS identical FROM pings GROUP BY 1 HAVING count(*) > 1
