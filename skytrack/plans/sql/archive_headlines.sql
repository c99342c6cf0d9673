-- The second non-blank stripped line of each archived text, else the first, else a default.
WITH parts AS (
  SELECT file_name,
         list_filter(
           list_transform(
             regexp_split_to_array(text, '\r\n|[\n\x0B\f\r\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]'),
             lambda s: regexp_replace(s, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
           lambda s: s <> '') AS kept
  FROM daily_reports
)
SELECT file_name, coalesce(kept[2], kept[1], 'Briefing ready') AS headline FROM parts
