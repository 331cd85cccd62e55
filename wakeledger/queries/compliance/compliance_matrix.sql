-- Each vessel's cells as one line of text.
-- uses: compliance_missing_cells
SELECT
    division, imono, vessel_name,
    string_agg(strftime(event_date, '%d-%m-%Y=') || report_status, ',' ORDER BY event_date)
        AS cells,
    count(*) FILTER (NOT highlight) AS ok_days,
    count(*) FILTER (highlight) AS missing_days
FROM compliance_missing_cells
GROUP BY ALL
