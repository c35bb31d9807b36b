WITH dp AS (SELECT DISTINCT * FROM pings),
dm AS (SELECT device, avg(speed) AS ds, avg(altitude) AS da FROM dp WHERE device IS NOT NULL GROUP BY 1),
s1 AS (SELECT dp.*, coalesce(speed, dm.ds) AS s1, coalesce(altitude, dm.da) AS a1 FROM dp LEFT JOIN dm USING (device)),
um AS (SELECT user_id, avg(s1) AS us, avg(a1) AS ua FROM s1 WHERE user_id IS NOT NULL GROUP BY 1),
sens AS (SELECT s1.*, coalesce(s1.s1, um.us, 0.0) AS speed_f, coalesce(s1.a1, um.ua, 0.0) AS altitude_f
         FROM s1 LEFT JOIN um USING (user_id))
SELECT user_id, speed_f AS speed, altitude_f AS altitude, battery_state FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updatedAt, _id) AS rn FROM sens WHERE user_id IS NOT NULL) WHERE rn = 1
