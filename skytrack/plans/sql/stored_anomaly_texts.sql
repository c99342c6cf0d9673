-- Per date of the stored anomaly log, its anomalies as text lines in time order.
WITH dates AS (
  SELECT unnest(generate_series((SELECT min(detected_at) FROM anomaly_log)::DATE, (SELECT max(detected_at) FROM anomaly_log)::DATE,
                                INTERVAL 1 DAY))::DATE AS date
),
lines AS (
  SELECT detected_at::DATE AS date, detected_at, anomaly_id,
         '  [' || upper(anomaly_type) || '] ' || CASE WHEN callsign IS NULL OR callsign = '' THEN '(no callsign)' ELSE callsign END
         || ' [' || coalesce(icao_hex, 'None') || ']: ' || coalesce(description, 'None') AS line
  FROM anomaly_log
),
texts AS (
  SELECT date, string_agg(line, chr(10) ORDER BY detected_at, anomaly_id) AS digest, count(*)::INTEGER AS lines FROM lines GROUP BY date
)
SELECT d.date, coalesce(t.digest, 'No anomalies detected.') AS digest, coalesce(t.lines, 0)::INTEGER AS lines
FROM dates d LEFT JOIN texts t USING (date)
