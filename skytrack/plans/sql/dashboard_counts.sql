-- Row count of every dashboard table at 2026-03-28 12:00 UTC.
WITH recent AS (
  SELECT * FROM ({{anomaly_rows}})
  WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-14 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00'
  ORDER BY detected_at DESC, icao_hex ASC NULLS FIRST, anomaly_type ASC NULLS FIRST, callsign ASC NULLS FIRST
  LIMIT 500
)
SELECT 'daily_traffic' AS table_name, (SELECT count(*) FROM ({{lookback_traffic}}))::BIGINT AS rows
UNION ALL SELECT 'summary_stats', 1
UNION ALL SELECT 'hourly_activity', 24
UNION ALL SELECT 'activity_intensity', 24
UNION ALL SELECT 'top_callsigns', (SELECT count(*) FROM ({{top_callsigns}}))
UNION ALL SELECT 'altitude_distribution', (SELECT count(*) FROM ({{altitude_bands}}))
UNION ALL SELECT 'recent_anomalies', (SELECT count(*) FROM recent)
UNION ALL SELECT 'anomaly_rate', 1
UNION ALL SELECT 'anomaly_types', (SELECT count(DISTINCT anomaly_type) FROM recent WHERE anomaly_type <> '')
UNION ALL SELECT 'notable_events_scan', (SELECT count(*) FROM notable_events)
