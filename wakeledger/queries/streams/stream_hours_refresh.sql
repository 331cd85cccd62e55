-- The history after all announced increments, in date order.
-- uses: spliced_rows, increment_rows
WITH announced AS (
    SELECT DISTINCT batch_date AS run, cutoff FROM increment_rows
    WHERE cutoff IS NOT NULL
        AND batch_date IN (SELECT batch_date FROM run_markers WHERE feed = 'increment')
)
SELECT
    imono, eventid, reporttime, spantype, batch_date,
    booked_us / 3.6e9 AS hours,
    sum(booked_us) OVER (
        PARTITION BY imono ORDER BY reporttime, eventid, spantype, booked_us
        ROWS UNBOUNDED PRECEDING
    ) / 3.6e9 AS cumulative_hours
FROM spliced_rows
WHERE (batch_date IS NULL OR batch_date IN (SELECT run FROM announced))
    AND NOT EXISTS (
        SELECT 1 FROM announced
        WHERE (run <= batch_date) IS NOT TRUE AND (reporttime < cutoff) IS NOT TRUE
    )
