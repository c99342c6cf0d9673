-- Notable events, newest date text first, undated last, ties by entry id.
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, entry_id)::INTEGER AS rank, entry_id, date, time_local, callsign,
       icao_hex, altitude_ft, speed_kts, heading_deg, event, notes
FROM notable_events
