-- Per scheduled scan: ingested contacts, flights it opened, row-rule firings on its ingested contacts, and whether any of the last two happened.
WITH c AS ({{ingested_contacts}}),
ranges AS (
  SELECT priority, range_id, aircraft_class, ('0x' || low_hex)::BIGINT AS lo, ('0x' || high_hex)::BIGINT AS hi FROM address_ranges
),
parsed AS (
  SELECT c.*, CASE WHEN regexp_full_match(icao_hex, '[0-9A-Fa-f]{1,6}') THEN ('0x' || icao_hex)::BIGINT END AS v FROM c
),
classed AS (
  SELECT p.*, coalesce((SELECT arg_min(r.aircraft_class, [r.priority, r.range_id]) FROM ranges r WHERE p.v BETWEEN r.lo AND r.hi), 'unknown') AS cls,
         coalesce(callsign <> '' AND EXISTS (SELECT 1 FROM watch_prefixes w WHERE starts_with(upper(p.callsign), upper(w.prefix))), false) AS watched
  FROM parsed p
),
fired AS (
  SELECT session_id,
         (CASE WHEN altitude_ft > 45000 THEN 1 ELSE 0 END)
         + (CASE WHEN altitude_ft <> 0 AND altitude_ft < 3000 AND speed_kts > 200 THEN 1 ELSE 0 END)
         + (CASE WHEN coalesce(callsign, '') = '' AND altitude_ft > 20000 THEN 1 ELSE 0 END)
         + (CASE WHEN cls IN ('military', 'foreign', 'unknown') THEN 1 ELSE 0 END)
         + (CASE WHEN watched THEN 1 ELSE 0 END) AS n
  FROM classed
),
counts AS (SELECT session_id, count(*) AS contacts, sum(n) AS row_anomalies FROM fired GROUP BY session_id),
opened AS (SELECT session_id, count(*) AS n FROM ({{merged_flights}}) WHERE is_new GROUP BY session_id)
SELECT l.session_id, l.scan_time, coalesce(k.contacts, 0)::BIGINT AS contacts, coalesce(o.n, 0)::BIGINT AS new_flights,
       coalesce(k.row_anomalies, 0)::BIGINT AS row_anomalies,
       coalesce(o.n, 0) > 0 OR coalesce(k.row_anomalies, 0) > 0 AS active
FROM scan_log l LEFT JOIN counts k USING (session_id) LEFT JOIN opened o USING (session_id)
