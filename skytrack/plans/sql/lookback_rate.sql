-- Anomalies in the lookback ending 2026-03-28 12:00 UTC, per day over 14 days, and whether that is above 500.
SELECT count(*)::BIGINT AS total, count(*) / 14.0 AS per_day, count(*) / 14.0 > 500 AS high
FROM ({{anomaly_times}})
WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-14 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00'
