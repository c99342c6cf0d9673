-- Clean contacts of every scan: the receiver's when it delivered any, else the feed's geofenced vectors.
WITH receiver AS ({{clean_contacts}}),
kept AS (SELECT snapshot_id, position FROM ({{feed_contacts}})),
feed AS (
  SELECT n.*, d.session_id, d.scan_time
  FROM ({{normalized_vectors}}) n
  JOIN kept USING (snapshot_id, position)
  JOIN ({{decoded_vectors}}) d USING (snapshot_id, position)
  WHERE d.session_id NOT IN (SELECT session_id FROM receiver)
)
SELECT 'receiver' AS source, report_id AS origin_id, 0 AS position, session_id, scan_time, icao_hex, callsign,
       altitude_ft, speed_kts, heading_deg, lat, lon
FROM receiver
UNION ALL
SELECT 'feed', snapshot_id, position, session_id, scan_time, icao_hex, callsign, altitude_ft, speed_kts, heading_deg, lat, lon
FROM feed
