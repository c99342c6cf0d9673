-- Each stored anomaly with its glossary definition, '' when the type is not listed.
SELECT a.anomaly_id, a.anomaly_type, coalesce(g.definition, '') AS definition
FROM anomaly_log a LEFT JOIN anomaly_glossary g ON g.anomaly_type = a.anomaly_type
