-- The history after all increments, with activities carried across the cutoffs.
-- uses: carried_rows
SELECT
    imono, eventid, reporttime, spantype, batch_date,
    carried_us / 3.6e9 AS hours,
    sum(carried_us) OVER (
        PARTITION BY imono ORDER BY reporttime, eventid, spantype, carried_us
        ROWS UNBOUNDED PRECEDING
    ) / 3.6e9 AS cumulative_hours
FROM carried_rows
