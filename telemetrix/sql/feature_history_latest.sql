SELECT user_id, computed_at, feature_version, total_entries, associated_devices, disk_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY computed_at DESC, feature_version DESC, total_entries DESC,
                                associated_devices DESC, disk_pct DESC NULLS LAST) AS rn FROM feature_history) WHERE rn = 1
