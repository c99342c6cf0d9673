-- Boxed vectors within 60 nm of the station, with their distance.
WITH d AS (
  SELECT snapshot_id, position,
         2 * 3440.065 * asin(sqrt(least(
           pow(sin(radians(lat - 41.4270) / 2), 2)
           + cos(radians(41.4270)) * cos(radians(lat)) * pow(sin(radians(lon - (-81.3990)) / 2), 2), 1))) AS distance_nm
  FROM ({{boxed_vectors}})
)
SELECT snapshot_id, position, distance_nm FROM d WHERE distance_nm <= 60
