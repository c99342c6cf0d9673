-- Decoded vectors as contacts: upper-cased address ('' for none), stripped callsign (blank as null),
-- feet and knots rounded half-even on the exact binary product.
SELECT snapshot_id, position,
       upper(coalesce(address, '')) AS icao_hex,
       nullif(regexp_replace(callsign,
         '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
         '', 'g'), '') AS callsign,
       printf('%.0f', baro_altitude_m * 3.28084)::INTEGER AS altitude_ft,
       printf('%.1f', velocity_ms * 1.94384)::DOUBLE AS speed_kts,
       track_deg AS heading_deg, lat, lon
FROM ({{decoded_vectors}})
