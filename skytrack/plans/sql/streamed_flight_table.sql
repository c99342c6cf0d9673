-- The flight table after streaming every contact.
SELECT icao_hex, first_seen, last_seen, scan_time, session_id, callsign, altitude_ft, speed_kts, heading_deg, lat, lon
FROM ({{merged_flights}})
