WITH p AS (
  SELECT DISTINCT user_id, _id, updatedAt, latitude, longitude, device FROM pings
  WHERE user_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)),
n AS (
  SELECT *, lead(_id) OVER w AS to_id, lead(updatedAt) OVER w AS to_time, lead(latitude) OVER w AS to_lat,
    lead(longitude) OVER w AS to_lon, lead(device) OVER w AS to_device
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY updatedAt, _id)),
d AS (
  SELECT user_id, _id AS from_id, to_id,
    6371 * 2 * asin(sqrt(least(1, sin(radians(to_lat - latitude) / 2) ^ 2
      + cos(radians(latitude)) * cos(radians(to_lat)) * sin(radians(to_lon - longitude) / 2) ^ 2))) AS distance_km,
    (epoch_us(to_time) - epoch_us(updatedAt)) / 1000000.0 AS seconds,
    coalesce(device = to_device, false) AS same_device
  FROM n WHERE to_id IS NOT NULL)
SELECT * FROM d WHERE distance_km > 1 + 900 * seconds / 3600
