WITH cp AS (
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
SELECT lat_long, ks IS NOT NULL AS valid, CAST(list_contains(ks, 'county') AS INTEGER) AS address_county_specific, CAST(list_contains(ks, 'suburb') AS INTEGER) AS address_suburb_specific, CAST(list_contains(ks, 'city') AS INTEGER) AS address_city_specific, CAST(list_contains(ks, 'town') AS INTEGER) AS address_town_specific, CAST(list_contains(ks, 'village') AS INTEGER) AS address_village_specific, CAST(list_contains(ks, 'city_district') AS INTEGER) AS address_city_district_specific, CAST(list_contains(ks, 'neighbourhood') AS INTEGER) AS address_neighbourhood_specific FROM cp
