WITH tc AS (WITH dp AS (SELECT DISTINCT * FROM pings),
  sec AS (SELECT user_id, CAST(hour(updatedAt) * 3600 + minute(updatedAt) * 60 + second(updatedAt) AS INTEGER) AS s, count(*) AS n
          FROM dp WHERE user_id IS NOT NULL GROUP BY 1, 2),
  mins AS (SELECT user_id, s // 60 AS mi, sum(n) AS n FROM sec GROUP BY 1, 2),
  nm AS (SELECT user_id, count(*) AS k FROM mins GROUP BY 1),
  two AS (SELECT user_id, mi AS top FROM (SELECT mins.*, row_number() OVER (PARTITION BY mins.user_id ORDER BY n DESC, mi) AS rn
          FROM mins JOIN nm USING (user_id) WHERE k = 2) WHERE rn = 1),
  ix AS (SELECT sec.*, row_number() OVER (PARTITION BY user_id ORDER BY s) AS i,
                sum(n) OVER (PARTITION BY user_id ORDER BY s) AS w, sum(n * CAST(s AS DOUBLE)) OVER (PARTITION BY user_id ORDER BY s) AS sx,
                sum(n * CAST(s AS DOUBLE) * s) OVER (PARTITION BY user_id ORDER BY s) AS sxx,
                count(*) OVER (PARTITION BY user_id) AS m
         FROM sec JOIN nm USING (user_id) WHERE k >= 3),
  pre AS (SELECT user_id, 0 AS i, 0.0 AS w, 0.0 AS sx, 0.0 AS sxx, max(m) AS m FROM ix GROUP BY 1
          UNION ALL SELECT user_id, i, w, sx, sxx, m FROM ix),
  cuts AS (SELECT a.user_id, a.i AS ca, b.i AS cb,
             (a.sxx - a.sx * a.sx / a.w) + ((b.sxx - a.sxx) - (b.sx - a.sx) ** 2 / (b.w - a.w))
             + ((e.sxx - b.sxx) - (e.sx - b.sx) ** 2 / (e.w - b.w)) AS cost
           FROM pre a JOIN pre b ON a.user_id = b.user_id AND a.i >= 1 AND b.i > a.i
           JOIN pre e ON e.user_id = a.user_id AND e.i = e.m AND b.i < e.m),
  best AS (SELECT user_id, ca, cb FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cost, ca, cb) AS rn FROM cuts) WHERE rn = 1)
  SELECT sec.user_id, sec.s AS second_of_day,
         CASE WHEN nm.k = 1 THEN 'class_0'
              WHEN nm.k = 2 THEN CASE WHEN sec.s // 60 = two.top THEN 'class_0' ELSE 'class_1' END
              ELSE CASE WHEN ix.i <= best.ca THEN 'class_0' WHEN ix.i <= best.cb THEN 'class_1' ELSE 'class_2' END END AS timing_class,
         sec.n AS n_pings
  FROM sec JOIN nm USING (user_id) LEFT JOIN two USING (user_id) LEFT JOIN ix ON ix.user_id = sec.user_id AND ix.s = sec.s
  LEFT JOIN best ON best.user_id = sec.user_id)
SELECT user_id, CAST(coalesce(sum(n_pings) FILTER (WHERE timing_class = 'class_0'), 0) AS BIGINT) AS entries_timing_class_0, CAST(coalesce(sum(n_pings) FILTER (WHERE timing_class = 'class_1'), 0) AS BIGINT) AS entries_timing_class_1, CAST(coalesce(sum(n_pings) FILTER (WHERE timing_class = 'class_2'), 0) AS BIGINT) AS entries_timing_class_2 FROM tc GROUP BY 1
