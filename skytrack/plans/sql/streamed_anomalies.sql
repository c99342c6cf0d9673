-- Row anomalies after streaming every contact: each report's firing rules once.
SELECT * FROM ({{detected_anomalies}})
