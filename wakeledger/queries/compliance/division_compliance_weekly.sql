-- Expected reports by division and week.
-- uses: expected_reports
SELECT
    division,
    date_trunc('week', expected_day)::DATE AS week_start,
    count(*) AS expected,
    count(*) FILTER (days_late <= 0) AS on_time,
    count(*) FILTER (days_late > 0) AS late,
    count(*) FILTER (days_late IS NULL) AS missing,
    count(*) FILTER (days_late <= 0) / count(*) AS on_time_share,
    avg(days_late) FILTER (days_late > 0) AS mean_days_late
FROM expected_reports
GROUP BY ALL
