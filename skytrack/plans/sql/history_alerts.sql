-- Both history rules at ticks whose scan delivered contacts and whose date has at least three earlier flight dates in the week.
WITH counts AS (SELECT first_seen::DATE AS d, count(*) AS n FROM ({{merged_flights}}) GROUP BY 1),
sessions AS (
  SELECT DISTINCT session_id FROM contact_reports
  UNION SELECT DISTINCT session_id FROM ({{feed_contacts}})
),
qualifying AS (
  SELECT DISTINCT l.scan_time AS tick
  FROM scan_log l JOIN sessions USING (session_id)
  WHERE l.scan_time >= (SELECT min(scan_time)::DATE FROM contact_reports)
    AND (SELECT count(*) FROM counts c WHERE c.d BETWEEN l.scan_time::DATE - 7 AND l.scan_time::DATE - 1) >= 3
)
SELECT tick, 9::INTEGER AS rule_no, anomaly_type, icao_hex, NULL::VARCHAR AS callsign
FROM ({{traffic_deviations}}) WHERE tick IN (SELECT tick FROM qualifying)
UNION ALL
SELECT tick, 10, anomaly_type, icao_hex, callsign
FROM ({{missing_regulars}}) WHERE tick IN (SELECT tick FROM qualifying)
