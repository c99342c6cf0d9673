-- Per flight date, one text line per address (its first flight that day), first 80 by start then address.
WITH f AS ({{merged_flights}}),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY first_seen::DATE, icao_hex ORDER BY first_seen) AS k FROM f
),
ranked AS (
  SELECT *, first_seen::DATE AS date, row_number() OVER (PARTITION BY first_seen::DATE ORDER BY first_seen, icao_hex) AS n
  FROM firsts WHERE k = 1
),
lines AS (
  SELECT date, n,
         concat_ws(' — ',
           '  ' || CASE WHEN callsign IS NULL OR callsign = '' THEN '(no callsign)' ELSE callsign END || ' [' || icao_hex || ']',
           CASE WHEN altitude_ft IS NULL OR altitude_ft = 0 THEN 'alt unknown' ELSE format('{:,}', altitude_ft) || ' ft' END,
           CASE WHEN speed_kts IS NOT NULL AND speed_kts <> 0 THEN printf('%.0f', speed_kts) || ' kts' END,
           CASE WHEN heading_deg IS NOT NULL AND heading_deg <> 0 THEN 'hdg ' || printf('%.0f', heading_deg) || '°' END,
           CASE WHEN lat IS NOT NULL AND lat <> 0 AND lon IS NOT NULL AND lon <> 0 THEN '@ ' || printf('%.3f', lat) || ',' || printf('%.3f', lon) END
         ) AS line
  FROM ranked WHERE n <= 80
),
texts AS (SELECT date, string_agg(line, chr(10) ORDER BY n) AS digest, count(*)::INTEGER AS lines FROM lines GROUP BY date)
SELECT d.date, coalesce(t.digest, 'No flights logged today.') AS digest, coalesce(t.lines, 0)::INTEGER AS lines
FROM ({{flight_dates}}) d LEFT JOIN texts t USING (date)
