-- Per tick with missing regulars: how many, the first twelve callsigns in order and how many more.
WITH m AS (SELECT tick, callsign FROM ({{history_alerts}}) WHERE anomaly_type = 'missing_regular'),
names AS (
  SELECT tick, count(*) AS n_missing,
         list_sort(list_distinct(list(callsign) FILTER (WHERE callsign IS NOT NULL AND callsign <> ''))) AS names
  FROM m GROUP BY tick
)
SELECT tick, n_missing::BIGINT AS n_missing,
       coalesce(array_to_string(list_slice(names, 1, 12), ', '), '')
         || CASE WHEN coalesce(len(names), 0) > 12 THEN ', +' || (len(names) - 12)::VARCHAR || ' more' ELSE '' END AS shown
FROM names
