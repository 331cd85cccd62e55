-- Each vessel's final hours without and with carry-over.
-- uses: carried_rows
SELECT
    imono,
    count(*) AS reports,
    sum(booked_us) / 3.6e9 AS booked_hours,
    sum(carried_us) / 3.6e9 AS carried_hours,
    sum(carried_us - booked_us) / 3.6e9 AS lost_hours,
    count(*) FILTER (carried_us > 0) - count(*) FILTER (booked_us > 0) AS reports_affected
FROM carried_rows
GROUP BY imono
