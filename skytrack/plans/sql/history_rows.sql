-- History-rule anomalies at qualifying ticks in the anomaly log's layout, with the library's descriptions.
WITH dev AS ({{traffic_deviations}}),
qual AS (SELECT DISTINCT tick FROM ({{history_alerts}}))
SELECT 'N/A' AS icao_hex, NULL::VARCHAR AS callsign, 'traffic_deviation' AS anomaly_type,
       'Traffic is ' || format('{:,.1f}', pct) || '% ' || direction || ' the ' || days_sampled::VARCHAR || '-day average ('
         || today_count::VARCHAR || ' flights so far against ' || format('{:,.1f}', avg_daily) || ' per day)' AS description,
       tick AS detected_at, NULL::INTEGER AS altitude_ft
FROM dev WHERE tick IN (SELECT tick FROM qual)
UNION ALL
SELECT 'N/A', callsign, 'missing_regular',
       'Regular callsign ' || callsign || ', usually seen near this time on 3 of the last 7 days, has not flown today',
       tick, NULL::INTEGER
FROM ({{missing_regulars}}) WHERE tick IN (SELECT tick FROM qual)
