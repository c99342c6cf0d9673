-- The anomaly log folded into episodes: like rows at most two hours apart.
WITH log AS (
  SELECT upper(icao_hex) AS address, anomaly_type, CASE WHEN upper(icao_hex) = 'N/A' THEN callsign END AS station, callsign, detected_at
  FROM ({{appended_anomalies}})
),
marked AS (
  SELECT *, coalesce(detected_at - lag(detected_at) OVER w > INTERVAL 2 HOURS, true)::INT AS opens
  FROM log WINDOW w AS (PARTITION BY address, anomaly_type, station ORDER BY detected_at)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY address, anomaly_type, station ORDER BY detected_at ROWS UNBOUNDED PRECEDING) AS episode FROM marked
)
SELECT address AS icao_hex, anomaly_type,
       first(callsign ORDER BY detected_at DESC, callsign) FILTER (WHERE callsign IS NOT NULL) AS callsign,
       min(detected_at) AS started_at, max(detected_at) AS ended_at, count(*) AS alerts
FROM numbered GROUP BY address, anomaly_type, station, episode
