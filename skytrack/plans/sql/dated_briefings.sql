-- Archive files named briefing_YYYY-MM-DD.txt with a real date, their text and summary.
SELECT try_strptime(regexp_extract(file_name, '^briefing_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$', 1), '%Y-%m-%d')::DATE AS date,
       regexp_extract(file_name, '^briefing_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$', 1) AS slug,
       r.text, s.summary
FROM daily_reports r JOIN ({{archive_summaries}}) s USING (file_name)
WHERE regexp_full_match(file_name, 'briefing_[0-9]{4}-[0-9]{2}-[0-9]{2}\.txt')
  AND try_strptime(regexp_extract(file_name, '^briefing_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$', 1), '%Y-%m-%d') IS NOT NULL
