-- Figures of 2026-03-28 up to 12:00 UTC with the rolling baseline of that date.
WITH f AS (SELECT * FROM ({{merged_flights}}) WHERE first_seen BETWEEN TIMESTAMPTZ '2026-03-28 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00'),
counts AS (SELECT first_seen::DATE AS d, count(*) AS n FROM ({{merged_flights}}) GROUP BY 1),
hours AS (SELECT hour(first_seen) AS h, count(*) AS n FROM f GROUP BY 1)
SELECT DATE '2026-03-28' AS date,
       (SELECT count(*) FROM f)::BIGINT AS flights,
       (SELECT count(DISTINCT icao_hex) FROM f)::BIGINT AS unique_aircraft,
       (SELECT arg_max(h, [n, -h]) FROM hours)::INTEGER AS busiest_hour,
       (SELECT count(*) FROM ({{anomaly_times}}) WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-28 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00')::BIGINT AS anomalies,
       coalesce((SELECT avg(n) FROM counts WHERE d BETWEEN DATE '2026-03-21' AND DATE '2026-03-27'), 0.0) AS avg_daily,
       (SELECT count(*) FROM counts WHERE d BETWEEN DATE '2026-03-21' AND DATE '2026-03-27')::BIGINT AS days_sampled
