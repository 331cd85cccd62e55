-- The vessel-days that exactly one feed has.
-- uses: wanted_reports, dated_consumption
SELECT imono, report_date, min(side) AS found_in, count(DISTINCT id) AS events
FROM (
    SELECT imono, reporttime::DATE AS report_date, 'database' AS side, eventid::VARCHAR AS id
    FROM wanted_reports
    UNION ALL
    SELECT imono, event_day, 'files', event_id FROM dated_consumption
)
WHERE imono IS NOT NULL AND report_date IS NOT NULL
GROUP BY imono, report_date
HAVING count(DISTINCT side) = 1
