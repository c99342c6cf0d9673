-- Flights of the example callsign in the week before the example time, newest first.
SELECT row_number() OVER (ORDER BY scan_time DESC, icao_hex)::INTEGER AS rank, icao_hex, first_seen, last_seen, altitude_ft
FROM ({{merged_flights}})
WHERE callsign = 'QXA100' AND scan_time BETWEEN TIMESTAMPTZ '2026-03-21 12:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00'
