WITH dp AS (SELECT DISTINCT * FROM pings),
devos AS (
  SELECT device, v AS devos_v FROM (
    SELECT device, v, row_number() OVER (PARTITION BY device ORDER BY n DESC, v ASC) AS rn FROM (
      SELECT device, os_version AS v, count(*) AS n FROM dp
      WHERE device IS NOT NULL AND NOT (os_version IS NULL OR regexp_matches(os_version, '^\s*$')) AND os_version <> 'nan' GROUP BY 1, 2)) WHERE rn = 1),
usrloc AS (
  SELECT user_id, v AS usrloc_v FROM (
    SELECT user_id, v, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, v ASC) AS rn FROM (
      SELECT user_id, preferred_locale AS v, count(*) AS n FROM dp
      WHERE user_id IS NOT NULL AND NOT (preferred_locale IS NULL OR regexp_matches(preferred_locale, '^\s*$')) GROUP BY 1, 2)) WHERE rn = 1),
ol AS (
  SELECT dp.*, CASE WHEN (dp.os_version IS NULL OR regexp_matches(dp.os_version, '^\s*$')) OR dp.os_version = 'nan' THEN devos.devos_v ELSE dp.os_version END AS o,
         CASE WHEN (dp.preferred_locale IS NULL OR regexp_matches(dp.preferred_locale, '^\s*$')) THEN usrloc.usrloc_v ELSE dp.preferred_locale END AS l
  FROM dp LEFT JOIN devos USING (device) LEFT JOIN usrloc USING (user_id)),
osl AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(o, '[^0-9.]', '', 'g'), '[0-9]')
            THEN TRY_CAST(CASE WHEN strpos(regexp_replace(o, '[^0-9.]', '', 'g'), '.') = 0 THEN regexp_replace(o, '[^0-9.]', '', 'g')
                 ELSE split_part(regexp_replace(o, '[^0-9.]', '', 'g'), '.', 1) || '.' || split_part(regexp_replace(o, '[^0-9.]', '', 'g'), '.', 2) END AS DOUBLE) END AS os_version_num,
               CASE WHEN l IS NULL OR substr(l, 1, 2) IN ('na', 'un') THEN 'en' ELSE substr(l, 1, 2) END AS language FROM ol)
SELECT user_id, count(DISTINCT language) AS different_locales FROM osl WHERE user_id IS NOT NULL GROUP BY 1
