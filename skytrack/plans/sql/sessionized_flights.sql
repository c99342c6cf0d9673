-- Flights from contacts alone on the two-hour gap, with their contact counts.
WITH contacts AS ({{clean_contacts}}),
marked AS (
  SELECT *, CASE WHEN lag(scan_time) OVER w IS NULL
                   OR epoch_us(scan_time) - epoch_us(lag(scan_time) OVER w) > 7200000000 THEN 1 ELSE 0 END AS opens
  FROM contacts
  WINDOW w AS (PARTITION BY icao_hex ORDER BY scan_time, report_id)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY icao_hex ORDER BY scan_time, report_id ROWS UNBOUNDED PRECEDING) AS fno
  FROM marked
)
SELECT icao_hex,
       min(scan_time) AS first_seen,
       max(scan_time) AS last_seen,
       min(scan_time) AS scan_time,
       arg_min(session_id, [epoch_us(scan_time), report_id]) AS session_id,
       count(*)::BIGINT AS contacts,
       arg_max(callsign, [epoch_us(scan_time), report_id]) FILTER (WHERE callsign IS NOT NULL) AS callsign,
       arg_max(altitude_ft, [epoch_us(scan_time), report_id]) FILTER (WHERE altitude_ft IS NOT NULL) AS altitude_ft,
       arg_max(speed_kts, [epoch_us(scan_time), report_id]) FILTER (WHERE speed_kts IS NOT NULL) AS speed_kts,
       arg_max(heading_deg, [epoch_us(scan_time), report_id]) FILTER (WHERE heading_deg IS NOT NULL) AS heading_deg,
       arg_max(lat, [epoch_us(scan_time), report_id]) FILTER (WHERE lat IS NOT NULL) AS lat,
       arg_max(lon, [epoch_us(scan_time), report_id]) FILTER (WHERE lon IS NOT NULL) AS lon
FROM numbered
GROUP BY icao_hex, fno
