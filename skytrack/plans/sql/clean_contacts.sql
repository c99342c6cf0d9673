-- Receiver contacts, each report once, address upper-cased, callsign stripped of Unicode white space.
SELECT report_id,
       any_value(session_id) AS session_id,
       any_value(scan_time) AS scan_time,
       any_value(received_at) AS received_at,
       upper(any_value(icao_hex)) AS icao_hex,
       regexp_replace(any_value(callsign),
         '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
         '', 'g') AS callsign,
       any_value(altitude_ft) AS altitude_ft,
       any_value(speed_kts) AS speed_kts,
       any_value(heading_deg) AS heading_deg,
       any_value(lat) AS lat,
       any_value(lon) AS lon
FROM contact_reports
GROUP BY report_id
