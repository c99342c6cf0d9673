-- Per date, the five latest stored anomalies listed oldest first, descriptions cut to 80 characters.
WITH r AS (
  SELECT *, detected_at::DATE AS date, row_number() OVER (PARTITION BY detected_at::DATE ORDER BY detected_at DESC, anomaly_id DESC) AS n
  FROM anomaly_log
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY detected_at, anomaly_id)::INTEGER AS rank, anomaly_id, detected_at,
       anomaly_type, substring(description, 1, 80) AS description
FROM r WHERE n <= 5
