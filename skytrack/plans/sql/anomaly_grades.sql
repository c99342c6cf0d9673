-- Severity of each stored anomaly from substrings of its lower-cased type.
SELECT anomaly_id, anomaly_type,
       CASE WHEN contains(lower(anomaly_type), 'military') OR contains(lower(anomaly_type), 'restricted') THEN 'danger'
            WHEN contains(lower(anomaly_type), 'unusual') OR contains(lower(anomaly_type), 'low') THEN 'warn'
            ELSE 'info' END AS severity
FROM anomaly_log
