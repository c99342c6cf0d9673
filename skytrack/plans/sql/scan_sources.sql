-- Per scheduled scan: receiver reports, kept feed vectors, the source used and its count.
WITH r AS (SELECT session_id, count(DISTINCT report_id) AS n FROM contact_reports GROUP BY 1),
f AS (SELECT session_id, count(*) AS n FROM ({{feed_contacts}}) GROUP BY 1)
SELECT l.session_id, l.scan_time, coalesce(r.n, 0)::BIGINT AS receiver_contacts, coalesce(f.n, 0)::BIGINT AS feed_contacts,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 'receiver' WHEN coalesce(f.n, 0) > 0 THEN 'feed' ELSE 'none' END AS source_used,
       CASE WHEN coalesce(r.n, 0) > 0 THEN r.n WHEN coalesce(f.n, 0) > 0 THEN f.n ELSE 0 END::BIGINT AS used_contacts
FROM scan_log l LEFT JOIN r USING (session_id) LEFT JOIN f USING (session_id)
