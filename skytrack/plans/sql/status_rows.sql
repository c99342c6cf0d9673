-- Status at 2026-03-28 12:00 UTC: the day's five latest anomalies listed in ascending order, with the day-so-far figures.
WITH day AS (
  SELECT * FROM ({{appended_anomalies}})
  WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-28 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00'
),
latest AS (
  SELECT * FROM day
  ORDER BY detected_at DESC, icao_hex NULLS FIRST, anomaly_type NULLS FIRST, callsign NULLS FIRST
  LIMIT 5
),
ranked AS (
  SELECT row_number() OVER (ORDER BY detected_at, icao_hex NULLS FIRST, anomaly_type NULLS FIRST, callsign NULLS FIRST)::INTEGER AS rank,
         detected_at, icao_hex, callsign, anomaly_type, substring(description, 1, 80) AS description
  FROM latest
),
fig AS ({{day_so_far}})
SELECT r.rank, r.detected_at, r.icao_hex, r.callsign, r.anomaly_type, r.description,
       fig.flights, fig.unique_aircraft AS aircraft, fig.busiest_hour, fig.anomalies, fig.avg_daily, fig.days_sampled
FROM fig LEFT JOIN ranked r ON true
