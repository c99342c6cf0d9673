-- Snapshots whose payload is not JSON (no position) and state vectors shorter than eleven elements.
WITH s AS (SELECT snapshot_id, any_value(payload) AS payload FROM state_snapshots GROUP BY snapshot_id),
st AS (SELECT snapshot_id, json_extract(payload, '$.states') AS states FROM s WHERE json_valid(payload)),
v AS (
  SELECT snapshot_id, unnest(json_extract(states, '$[*]')) AS vec,
         generate_subscripts(json_extract(states, '$[*]'), 1) - 1 AS position
  FROM st WHERE json_type(states) = 'ARRAY'
)
SELECT snapshot_id, NULL::INTEGER AS position, 'unparseable' AS reason FROM s WHERE NOT json_valid(payload)
UNION ALL
SELECT snapshot_id, position::INTEGER, 'short_vector' FROM v WHERE json_type(vec) = 'ARRAY' AND json_array_length(vec) < 11
