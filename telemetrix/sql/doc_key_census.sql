WITH o AS (
  SELECT list_distinct(json_keys(body)) AS ks FROM ping_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
k AS (SELECT unnest(ks) AS key FROM o),
names(key, canonical) AS (VALUES
  ('_id', '_id'), ('id', '_id'), ('user_id', 'user_id'), ('device', 'device'), ('updatedAt', 'updatedAt'),
  ('updatedat', 'updatedAt'), ('latitude', 'latitude'), ('longitude', 'longitude'), ('battery', 'battery'),
  ('battery-level', 'battery'), ('battery_state', 'battery_state'), ('battery-state', 'battery_state'),
  ('speed', 'speed'), ('Speed', 'speed'), ('altitude', 'altitude'), ('Altitude', 'altitude'), ('build', 'build'),
  ('memory_used', 'memory_used'), ('memory-used', 'memory_used'), ('Memoryused', 'memory_used'),
  ('Memory Used', 'memory_used'), ('Memory used', 'memory_used'),
  ('memory_total', 'memory_total'), ('memory-total', 'memory_total'), ('Memorytotal', 'memory_total'),
  ('Memory Total', 'memory_total'), ('Memory total', 'memory_total'),
  ('disk_available', 'disk_available'), ('disk-available', 'disk_available'), ('Diskavailable', 'disk_available'),
  ('Disk Available', 'disk_available'), ('disk_total', 'disk_total'), ('disk-total', 'disk_total'),
  ('Disktotal', 'disk_total'), ('Disk Total', 'disk_total'),
  ('pin_or_fingerprint_set', 'pin_or_fingerprint_set'), ('pin-or-fingerprint-set', 'pin_or_fingerprint_set'),
  ('Pinorfingerprintset', 'pin_or_fingerprint_set'), ('Pin Or Fingerprint Set', 'pin_or_fingerprint_set'),
  ('url', 'url'), ('brand', 'brand'), ('carrier', 'carrier'), ('os-version', 'os_version'),
  ('os_version', 'os_version'), ('preferred-locale', 'preferred_locale'), ('preferred_locale', 'preferred_locale'),
  ('platform', 'platform'))
SELECT k.key, count(*) AS n_docs, names.canonical FROM k LEFT JOIN names ON names.key = k.key GROUP BY k.key, names.canonical
