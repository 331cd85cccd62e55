-- Hours by vessel and calendar month.
-- uses: booked_reports
WITH months AS (
    SELECT
        imono,
        date_trunc('month', reporttime)::DATE AS month_start,
        count(*) AS reports,
        count(*) FILTER (booked_us > 0) AS propelling_reports,
        sum(booked_us) / 3.6e9 AS hours
    FROM booked_reports WHERE reporttime IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    hours / (24 * day(last_day(month_start))) AS utilisation,
    sum(hours) OVER (PARTITION BY imono ORDER BY month_start) AS closing_hours
FROM months
