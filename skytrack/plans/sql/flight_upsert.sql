-- The merged flight table with is_new for flights not stored before.
SELECT icao_hex, first_seen, last_seen, scan_time, session_id, callsign, altitude_ft, speed_kts, heading_deg, lat, lon, is_new
FROM ({{merged_flights}})
