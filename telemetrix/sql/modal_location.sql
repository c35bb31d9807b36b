WITH dp AS (SELECT DISTINCT * FROM pings),
mc AS (SELECT user_id, round_even(latitude * 10000.0, 0) AS la, round_even(longitude * 10000.0, 0) AS lo, count(*) AS n FROM dp
       WHERE user_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3),
modal AS (SELECT user_id, la, lo, n FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, la, lo) AS rn FROM mc) WHERE rn = 1)
SELECT user_id, la / 10000.0 AS latitude, lo / 10000.0 AS longitude, n AS n_pings FROM modal
