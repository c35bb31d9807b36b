WITH dp AS (SELECT DISTINCT * FROM pings)
SELECT user_id,
  100.0 * sum(memory_used) FILTER (WHERE memory_used IS NOT NULL AND memory_total IS NOT NULL)
        / nullif(sum(memory_total) FILTER (WHERE memory_used IS NOT NULL AND memory_total IS NOT NULL), 0) AS memory_pct,
  100.0 * sum(disk_available) FILTER (WHERE disk_available IS NOT NULL AND disk_total IS NOT NULL)
        / nullif(sum(disk_total) FILTER (WHERE disk_available IS NOT NULL AND disk_total IS NOT NULL), 0) AS disk_pct,
  coalesce(CAST(count(*) FILTER (WHERE pin_or_fingerprint_set = 'yes') AS DOUBLE)
        / nullif(count(*) FILTER (WHERE NOT (pin_or_fingerprint_set IS NULL OR regexp_matches(pin_or_fingerprint_set, '^\s*$'))), 0), 0.0) AS pin_or_fingerprint_ratio
FROM dp WHERE user_id IS NOT NULL GROUP BY 1
