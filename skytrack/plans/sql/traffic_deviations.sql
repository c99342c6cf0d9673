-- Ticks whose partial-day flight count differs from the rolling mean by more than 30 percent.
WITH f AS ({{merged_flights}}),
counts AS (SELECT first_seen::DATE AS d, count(*) AS n FROM f GROUP BY 1),
ticks AS (SELECT DISTINCT scan_time AS tick FROM scan_log WHERE scan_time >= (SELECT min(scan_time)::DATE FROM contact_reports)),
today AS (
  SELECT t.tick, (SELECT count(*) FROM f WHERE f.first_seen::DATE = t.tick::DATE AND f.first_seen <= t.tick) AS today_count
  FROM ticks t
),
base AS (
  SELECT t.tick, avg(c.n) AS avg_daily, count(c.n) AS days_sampled
  FROM ticks t LEFT JOIN counts c ON c.d BETWEEN t.tick::DATE - 7 AND t.tick::DATE - 1
  GROUP BY t.tick
)
SELECT t.tick, t.today_count::BIGINT AS today_count, b.avg_daily, b.days_sampled::BIGINT AS days_sampled,
       abs(t.today_count - b.avg_daily) / b.avg_daily * 100 AS pct,
       CASE WHEN t.today_count > b.avg_daily THEN 'above' ELSE 'below' END AS direction,
       'N/A' AS icao_hex, 'traffic_deviation' AS anomaly_type
FROM today t JOIN base b USING (tick)
WHERE b.avg_daily IS NOT NULL AND b.avg_daily <> 0 AND abs(t.today_count - b.avg_daily) / b.avg_daily > 0.30
