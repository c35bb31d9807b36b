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
    FROM cp WHERE ks IS NOT NULL AND a <> '' AND b <> '') WHERE rn = 1), miss AS (SELECT user_id, la / 10000.0 AS latitude, lo / 10000.0 AS longitude FROM modal
         WHERE NOT EXISTS (SELECT 1 FROM ans WHERE ans.la = modal.la AND ans.lo = modal.lo)),
cand AS (SELECT miss.user_id, p.place_id, sqrt((miss.latitude - p.latitude) ** 2 + (miss.longitude - p.longitude) ** 2) AS distance
         FROM miss, places p),
near AS (SELECT user_id, place_id, distance FROM (
           SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, place_id) AS rn FROM cand WHERE distance <= 0.02) WHERE rn = 1),
j AS (SELECT modal.user_id, ans.ks AS cks, map_keys(p.address) AS pks FROM modal
      LEFT JOIN ans ON modal.la = ans.la AND modal.lo = ans.lo
      LEFT JOIN near ON near.user_id = modal.user_id LEFT JOIN places p ON p.place_id = near.place_id)
SELECT user_id, CAST(coalesce(list_contains(coalesce(cks, pks), 'county'), false) AS INTEGER) AS address_county_specific, CAST(coalesce(list_contains(coalesce(cks, pks), 'suburb'), false) AS INTEGER) AS address_suburb_specific, CAST(coalesce(list_contains(coalesce(cks, pks), 'city'), false) AS INTEGER) AS address_city_specific, CAST(coalesce(list_contains(coalesce(cks, pks), 'town'), false) AS INTEGER) AS address_town_specific, CAST(coalesce(list_contains(coalesce(cks, pks), 'village'), false) AS INTEGER) AS address_village_specific, CAST(coalesce(list_contains(coalesce(cks, pks), 'city_district'), false) AS INTEGER) AS address_city_district_specific, CAST(coalesce(list_contains(coalesce(cks, pks), 'neighbourhood'), false) AS INTEGER) AS address_neighbourhood_specific,
       CASE WHEN cks IS NOT NULL THEN 'cache' WHEN pks IS NOT NULL THEN 'place' ELSE 'none' END AS source FROM j
