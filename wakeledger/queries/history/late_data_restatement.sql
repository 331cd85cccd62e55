-- The history after all increments.
-- uses: spliced_rows
SELECT
    imono, eventid, reporttime, spantype, batch_date,
    booked_us / 3.6e9 AS hours,
    sum(booked_us) OVER (
        PARTITION BY imono ORDER BY reporttime, eventid, spantype, booked_us
        ROWS UNBOUNDED PRECEDING
    ) / 3.6e9 AS cumulative_hours
FROM spliced_rows
WHERE removed_on IS NULL
