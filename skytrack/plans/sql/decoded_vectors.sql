-- Every state vector of every parseable snapshot with at least 11 elements, fields typed by position.
WITH s AS (
  SELECT snapshot_id, any_value(session_id) AS session_id, any_value(scan_time) AS scan_time, any_value(payload) AS payload
  FROM state_snapshots GROUP BY snapshot_id
),
st AS (SELECT snapshot_id, session_id, scan_time, json_extract(payload, '$.states') AS states FROM s WHERE json_valid(payload)),
v AS (
  SELECT snapshot_id, session_id, scan_time,
         unnest(json_extract(states, '$[*]')) AS vec,
         generate_subscripts(json_extract(states, '$[*]'), 1) - 1 AS position
  FROM st WHERE json_type(states) = 'ARRAY'
)
SELECT snapshot_id, position::INTEGER AS position, session_id, scan_time,
       CASE WHEN json_type(vec, '$[0]') = 'VARCHAR' THEN json_extract_string(vec, '$[0]') END AS address,
       CASE WHEN json_type(vec, '$[1]') = 'VARCHAR' THEN json_extract_string(vec, '$[1]') END AS callsign,
       CASE WHEN json_type(vec, '$[5]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(vec, '$[5]')::DOUBLE END AS lon,
       CASE WHEN json_type(vec, '$[6]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(vec, '$[6]')::DOUBLE END AS lat,
       CASE WHEN json_type(vec, '$[7]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(vec, '$[7]')::DOUBLE END AS baro_altitude_m,
       CASE WHEN json_type(vec, '$[8]') = 'BOOLEAN' THEN json_extract(vec, '$[8]')::BOOLEAN END AS on_ground,
       CASE WHEN json_type(vec, '$[9]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(vec, '$[9]')::DOUBLE END AS velocity_ms,
       CASE WHEN json_type(vec, '$[10]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(vec, '$[10]')::DOUBLE END AS track_deg
FROM v WHERE json_type(vec) = 'ARRAY' AND json_array_length(vec) >= 11
