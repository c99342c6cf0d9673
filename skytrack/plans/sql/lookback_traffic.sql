-- Flights and anomalies per date from midnight 14 days before 2026-03-28 12:00 UTC to that time; dates with flights only.
WITH f AS (SELECT first_seen::DATE AS day, count(*) AS flights FROM ({{merged_flights}})
           WHERE first_seen BETWEEN TIMESTAMPTZ '2026-03-14 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00' GROUP BY 1),
a AS (SELECT detected_at::DATE AS day, count(*) AS n FROM ({{anomaly_times}})
      WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-14 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00' GROUP BY 1)
SELECT f.day, f.flights::BIGINT AS flights, coalesce(a.n, 0)::BIGINT AS anomalies FROM f LEFT JOIN a USING (day)
