-- Each dated briefing with its label, summary, older and newer neighbours and the total.
SELECT date, strftime(date, '%b %-d, %Y') AS label, summary,
       lag(date) OVER (ORDER BY date) AS prev_date, lead(date) OVER (ORDER BY date) AS next_date,
       count(*) OVER () AS total
FROM ({{dated_briefings}})
