WITH dp AS (SELECT DISTINCT * FROM pings),
mc AS (SELECT user_id, round_even(latitude * 10000.0, 0) AS la, round_even(longitude * 10000.0, 0) AS lo, count(*) AS n FROM dp
       WHERE user_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3),
modal AS (SELECT user_id, la, lo, n FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, la, lo) AS rn FROM mc) WHERE rn = 1), cp AS (
  SELECT lat_long, try(decode(address)) AS js,
         CASE WHEN address IS NOT NULL AND json_valid(try(decode(address))) AND json_type(try(decode(address))) = 'OBJECT'
              THEN json_keys(try(decode(address))) END AS ks,
         regexp_extract(lat_long, '^\s*([-+]?[0-9]+(\.[0-9]*)?)\s*,\s*([-+]?[0-9]+(\.[0-9]*)?)\s*$', 1) AS a,
         regexp_extract(lat_long, '^\s*([-+]?[0-9]+(\.[0-9]*)?)\s*,\s*([-+]?[0-9]+(\.[0-9]*)?)\s*$', 3) AS b
  FROM address_cache),
ans AS (
  SELECT la, lo, lat_long, js, ks FROM (
    SELECT round_even(CAST(a AS DOUBLE) * 10000.0, 0) AS la, round_even(CAST(b AS DOUBLE) * 10000.0, 0) AS lo, lat_long, js, ks,
           row_number() OVER (PARTITION BY round_even(CAST(a AS DOUBLE) * 10000.0, 0), round_even(CAST(b AS DOUBLE) * 10000.0, 0)
                              ORDER BY js, lat_long) AS rn
    FROM cp WHERE ks IS NOT NULL AND a <> '' AND b <> '') WHERE rn = 1)
SELECT la / 10000.0 AS latitude, lo / 10000.0 AS longitude, count(*) AS n_users FROM modal
WHERE NOT EXISTS (SELECT 1 FROM ans WHERE ans.la = modal.la AND ans.lo = modal.lo) GROUP BY 1, 2
