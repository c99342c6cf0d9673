-- Feed state vectors the geofence keeps: parseable payload, at least 11 elements, airborne, inside the box and within 60 nm.
WITH s AS (
  SELECT snapshot_id, any_value(session_id) AS session_id, any_value(scan_time) AS scan_time, any_value(payload) AS payload
  FROM state_snapshots GROUP BY snapshot_id
),
st AS (
  SELECT snapshot_id, session_id, scan_time, json_extract(payload, '$.states') AS states
  FROM s WHERE json_valid(payload)
),
v AS (
  SELECT snapshot_id, session_id, scan_time,
         unnest(json_extract(states, '$[*]')) AS vec,
         generate_subscripts(json_extract(states, '$[*]'), 1) - 1 AS position
  FROM st WHERE json_type(states) = 'ARRAY'
),
typed AS (
  SELECT snapshot_id, position, session_id, scan_time,
         CASE WHEN json_type(vec, '$[6]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(vec, '$[6]')::DOUBLE END AS lat,
         CASE WHEN json_type(vec, '$[5]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(vec, '$[5]')::DOUBLE END AS lon,
         CASE WHEN json_type(vec, '$[8]') = 'BOOLEAN' THEN json_extract(vec, '$[8]')::BOOLEAN END AS on_ground
  FROM v WHERE json_type(vec) = 'ARRAY' AND json_array_length(vec) >= 11
)
SELECT snapshot_id, position, session_id, scan_time, lat, lon
FROM typed
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT coalesce(on_ground, false)
  AND lat BETWEEN 40.427 AND 42.427 AND lon BETWEEN -82.7327 AND -80.0653
  AND 2 * 3440.065 * asin(sqrt(least(
        pow(sin(radians(lat - 41.4270) / 2), 2)
        + cos(radians(41.4270)) * cos(radians(lat)) * pow(sin(radians(lon - (-81.3990)) / 2), 2), 1))) <= 60
