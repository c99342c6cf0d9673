-- Flights, distinct aircraft and anomalies in the lookback ending 2026-03-28 12:00 UTC, with the all-time busiest date.
WITH f AS ({{merged_flights}})
SELECT (SELECT count(*) FROM f WHERE first_seen BETWEEN TIMESTAMPTZ '2026-03-14 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00')::BIGINT AS total_flights,
       (SELECT count(DISTINCT icao_hex) FROM f WHERE first_seen BETWEEN TIMESTAMPTZ '2026-03-14 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00')::BIGINT AS unique_aircraft,
       (SELECT count(*) FROM ({{anomaly_times}}) WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-14 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00')::BIGINT AS anomaly_count,
       b.busiest_date, b.busiest_count
FROM ({{busiest_day}}) b
