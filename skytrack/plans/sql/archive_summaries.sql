-- The executive summary line of each archived text, unbolded and without leading #s.
WITH parts AS (
  SELECT file_name,
         list_filter(
           regexp_split_to_array(text, '\r\n|[\n\x0B\f\r\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]'),
           lambda s: contains(s, 'EXECUTIVE SUMMARY')) AS marked
  FROM daily_reports
),
stripped AS (
  SELECT file_name,
         regexp_replace(marked[1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS line
  FROM parts
)
SELECT file_name,
       coalesce(regexp_replace(regexp_replace(line, '\*\*(.+?)\*\*', '\1', 'g'),
                               '^#+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*', ''),
                'No summary available.') AS summary
FROM stripped
