WITH dp AS (SELECT DISTINCT * FROM pings),
devcar AS (
  SELECT device, v AS devcar_v FROM (
    SELECT device, v, row_number() OVER (PARTITION BY device ORDER BY n DESC, v ASC) AS rn FROM (
      SELECT device, carrier AS v, count(*) AS n FROM dp
      WHERE device IS NOT NULL AND NOT (carrier IS NULL OR regexp_matches(carrier, '^\s*$')) GROUP BY 1, 2)) WHERE rn = 1),
b AS (
  SELECT dp.*, CASE WHEN brand IN ('vivo','samsung','oppo','realme','redmi','xiaomi','oneplus','poco') THEN brand ELSE 'Other' END AS brand_bucket,
         CASE WHEN (dp.carrier IS NULL OR regexp_matches(dp.carrier, '^\s*$')) THEN devcar.devcar_v ELSE dp.carrier END AS c
  FROM dp LEFT JOIN devcar USING (device)),
bk AS (SELECT *, CASE WHEN trim(regexp_replace(regexp_replace(upper(c), '[^A-Z ]', ' ', 'g'), ' +', ' ', 'g')) LIKE '%JIO%' THEN 'JIO'
            WHEN trim(regexp_replace(regexp_replace(upper(c), '[^A-Z ]', ' ', 'g'), ' +', ' ', 'g')) LIKE '%AIRT%' THEN 'AIRTEL'
            WHEN trim(regexp_replace(regexp_replace(upper(c), '[^A-Z ]', ' ', 'g'), ' +', ' ', 'g')) LIKE '%VODA%' OR trim(regexp_replace(regexp_replace(upper(c), '[^A-Z ]', ' ', 'g'), ' +', ' ', 'g')) LIKE '%IDEA%' THEN 'VODAFONE'
            WHEN trim(regexp_replace(regexp_replace(upper(c), '[^A-Z ]', ' ', 'g'), ' +', ' ', 'g')) LIKE '%VI%' AND trim(regexp_replace(regexp_replace(upper(c), '[^A-Z ]', ' ', 'g'), ' +', ' ', 'g')) NOT LIKE '%SERVICE%' THEN 'VODAFONE'
            WHEN trim(regexp_replace(regexp_replace(upper(c), '[^A-Z ]', ' ', 'g'), ' +', ' ', 'g')) LIKE '%BSNL%' THEN 'BSNL'
            ELSE 'Other' END AS carrier_bucket FROM b)
SELECT _id, brand_bucket, carrier_bucket FROM bk
