-- Each distinct address with the class of its highest-priority inclusive range.
WITH addrs AS (SELECT DISTINCT upper(icao_hex) AS icao_hex FROM contact_reports),
parsed AS (
  SELECT icao_hex,
         CASE WHEN regexp_full_match(icao_hex, '[0-9A-Fa-f]{1,6}') THEN ('0x' || icao_hex)::BIGINT END AS v
  FROM addrs
),
ranges AS (
  SELECT priority, range_id, aircraft_class, country, ('0x' || low_hex)::BIGINT AS lo, ('0x' || high_hex)::BIGINT AS hi
  FROM address_ranges
),
hits AS (
  SELECT p.icao_hex, arg_min(r.aircraft_class, [r.priority, r.range_id]) AS aircraft_class,
         arg_min(r.country, [r.priority, r.range_id]) AS country
  FROM parsed p JOIN ranges r ON p.v BETWEEN r.lo AND r.hi
  GROUP BY p.icao_hex
)
SELECT a.icao_hex, coalesce(h.aircraft_class, 'unknown') AS aircraft_class, coalesce(h.country, 'Unknown') AS country
FROM addrs a LEFT JOIN hits h USING (icao_hex)
