-- Aircraft per scan and 10-mile ring, in scans that receiver and feed both delivered.
WITH kept AS (SELECT snapshot_id, position, session_id FROM ({{feed_contacts}})),
contacts AS (
  SELECT 'r' AS side, session_id, icao_hex, lat, lon FROM ({{clean_contacts}})
  UNION ALL
  SELECT 'f', k.session_id, n.icao_hex, n.lat, n.lon FROM ({{normalized_vectors}}) n JOIN kept k USING (snapshot_id, position)
),
nearest AS (
  SELECT session_id, icao_hex, side,
         min(2 * 3440.065 * asin(sqrt(least(
           pow(sin(radians(lat - 41.4270) / 2), 2)
           + cos(radians(41.4270)) * cos(radians(lat)) * pow(sin(radians(lon - (-81.3990)) / 2), 2), 1)))) AS nm
  FROM contacts
  WHERE icao_hex <> '' AND session_id IN (SELECT session_id FROM contacts GROUP BY 1 HAVING count(DISTINCT side) = 2)
  GROUP BY ALL
),
f AS (SELECT * FROM nearest WHERE side = 'f'),
r AS (SELECT * FROM nearest WHERE side = 'r'),
ringed AS (
  SELECT least(floor(f.nm / 10), 5) * 10 AS ring, 1 AS feed, (r.side IS NOT NULL)::INT AS heard, 0 AS alone
  FROM f LEFT JOIN r USING (session_id, icao_hex)
  UNION ALL
  SELECT least(floor(r.nm / 10), 5) * 10, 0, 0, 1 FROM r ANTI JOIN f USING (session_id, icao_hex) WHERE r.nm <= 60
)
SELECT ring_nm::INTEGER AS ring_nm, coalesce(sum(feed), 0)::BIGINT AS feed_aircraft, coalesce(sum(heard), 0)::BIGINT AS heard,
       sum(heard) / nullif(sum(feed), 0) AS share, coalesce(sum(alone), 0)::BIGINT AS receiver_only
FROM range(0, 60, 10) t(ring_nm) LEFT JOIN ringed ON ring = ring_nm GROUP BY ring_nm
