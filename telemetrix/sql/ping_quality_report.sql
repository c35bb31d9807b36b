SELECT '_id' AS column_name, count(*) AS n_rows, count(*) - count("_id") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("_id", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "_id") AS n_distinct FROM pings
UNION ALL
SELECT 'user_id' AS column_name, count(*) AS n_rows, count(*) - count("user_id") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "user_id") AS n_distinct FROM pings
UNION ALL
SELECT 'device' AS column_name, count(*) AS n_rows, count(*) - count("device") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("device", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "device") AS n_distinct FROM pings
UNION ALL
SELECT 'updatedAt' AS column_name, count(*) AS n_rows, count(*) - count("updatedAt") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "updatedAt") AS n_distinct FROM pings
UNION ALL
SELECT 'createdAt' AS column_name, count(*) AS n_rows, count(*) - count("createdAt") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "createdAt") AS n_distinct FROM pings
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS n_rows, count(*) - count("latitude") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "latitude") AS n_distinct FROM pings
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS n_rows, count(*) - count("longitude") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "longitude") AS n_distinct FROM pings
UNION ALL
SELECT 'battery' AS column_name, count(*) AS n_rows, count(*) - count("battery") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "battery") AS n_distinct FROM pings
UNION ALL
SELECT 'battery_state' AS column_name, count(*) AS n_rows, count(*) - count("battery_state") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("battery_state", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "battery_state") AS n_distinct FROM pings
UNION ALL
SELECT 'speed' AS column_name, count(*) AS n_rows, count(*) - count("speed") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "speed") AS n_distinct FROM pings
UNION ALL
SELECT 'altitude' AS column_name, count(*) AS n_rows, count(*) - count("altitude") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "altitude") AS n_distinct FROM pings
UNION ALL
SELECT 'build' AS column_name, count(*) AS n_rows, count(*) - count("build") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "build") AS n_distinct FROM pings
UNION ALL
SELECT 'memory_used' AS column_name, count(*) AS n_rows, count(*) - count("memory_used") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "memory_used") AS n_distinct FROM pings
UNION ALL
SELECT 'memory_total' AS column_name, count(*) AS n_rows, count(*) - count("memory_total") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "memory_total") AS n_distinct FROM pings
UNION ALL
SELECT 'disk_available' AS column_name, count(*) AS n_rows, count(*) - count("disk_available") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "disk_available") AS n_distinct FROM pings
UNION ALL
SELECT 'disk_total' AS column_name, count(*) AS n_rows, count(*) - count("disk_total") AS n_null,
       CAST(0 AS BIGINT) AS n_blank, count(DISTINCT "disk_total") AS n_distinct FROM pings
UNION ALL
SELECT 'pin_or_fingerprint_set' AS column_name, count(*) AS n_rows, count(*) - count("pin_or_fingerprint_set") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("pin_or_fingerprint_set", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "pin_or_fingerprint_set") AS n_distinct FROM pings
UNION ALL
SELECT 'url' AS column_name, count(*) AS n_rows, count(*) - count("url") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("url", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "url") AS n_distinct FROM pings
UNION ALL
SELECT 'brand' AS column_name, count(*) AS n_rows, count(*) - count("brand") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("brand", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "brand") AS n_distinct FROM pings
UNION ALL
SELECT 'carrier' AS column_name, count(*) AS n_rows, count(*) - count("carrier") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("carrier", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "carrier") AS n_distinct FROM pings
UNION ALL
SELECT 'os_version' AS column_name, count(*) AS n_rows, count(*) - count("os_version") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("os_version", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "os_version") AS n_distinct FROM pings
UNION ALL
SELECT 'preferred_locale' AS column_name, count(*) AS n_rows, count(*) - count("preferred_locale") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("preferred_locale", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "preferred_locale") AS n_distinct FROM pings
UNION ALL
SELECT 'platform' AS column_name, count(*) AS n_rows, count(*) - count("platform") AS n_null,
       CAST(count(*) FILTER (WHERE regexp_matches("platform", '^\s*$')) AS BIGINT) AS n_blank, count(DISTINCT "platform") AS n_distinct FROM pings
