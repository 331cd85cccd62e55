-- Each vessel's total hours and last report.
-- uses: booked_reports
SELECT
    imono,
    count(*) AS reports,
    sum(booked_us) / 3.6e9 AS total_hours,
    max(reporttime) AS last_reporttime,
    last(spantype ORDER BY place) AS last_spantype
FROM booked_reports WHERE reporttime IS NOT NULL
GROUP BY imono
