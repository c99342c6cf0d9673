-- Stored flights merged with every contact: a contact opens a flight when the
-- earlier points of its address ended more than two hours before it. Stored flights come first.
WITH contacts AS ({{clean_contacts}}),
points AS (
  SELECT icao_hex, scan_time AS s, scan_time AS e, false AS pinned, 1 AS rk, report_id AS rid, 1 AS n,
         session_id, callsign, altitude_ft, speed_kts, heading_deg, lat, lon
  FROM contacts
  UNION ALL
  SELECT icao_hex, first_seen, last_seen, true, 0, -1, 0,
         session_id, callsign, altitude_ft, speed_kts, heading_deg, lat, lon
  FROM flight_log
),
marked AS (
  SELECT *, CASE WHEN pinned OR max(e) OVER w IS NULL
                   OR epoch_us(s) - epoch_us(max(e) OVER w) > 7200000000 THEN 1 ELSE 0 END AS opens
  FROM points
  WINDOW w AS (PARTITION BY icao_hex ORDER BY rk, CASE WHEN pinned THEN e ELSE s END, s, rid
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY icao_hex ORDER BY rk, CASE WHEN pinned THEN e ELSE s END, s, rid
                             ROWS UNBOUNDED PRECEDING) AS fno
  FROM marked
)
SELECT icao_hex,
       coalesce(min(s) FILTER (WHERE pinned), min(s)) AS first_seen,
       max(e) AS last_seen,
       coalesce(min(s) FILTER (WHERE pinned), min(s)) AS scan_time,
       arg_min(session_id, [rk, epoch_us(s), rid]) AS session_id,
       sum(n)::BIGINT AS contacts,
       arg_max(callsign, [rk, epoch_us(s), rid]) FILTER (WHERE callsign IS NOT NULL) AS callsign,
       arg_max(altitude_ft, [rk, epoch_us(s), rid]) FILTER (WHERE altitude_ft IS NOT NULL) AS altitude_ft,
       arg_max(speed_kts, [rk, epoch_us(s), rid]) FILTER (WHERE speed_kts IS NOT NULL) AS speed_kts,
       arg_max(heading_deg, [rk, epoch_us(s), rid]) FILTER (WHERE heading_deg IS NOT NULL) AS heading_deg,
       arg_max(lat, [rk, epoch_us(s), rid]) FILTER (WHERE lat IS NOT NULL) AS lat,
       arg_max(lon, [rk, epoch_us(s), rid]) FILTER (WHERE lon IS NOT NULL) AS lon,
       NOT bool_or(pinned) AS is_new
FROM numbered
GROUP BY icao_hex, fno
