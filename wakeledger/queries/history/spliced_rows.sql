-- Every row that was ever in the history, with the run that removed it, if any.
-- uses: opening_rows, increment_rows
WITH entered AS (
    SELECT imono, eventid, reporttime, spantype, booked_us FROM opening_rows
    UNION ALL BY NAME
    SELECT
        imono, eventid, reporttime, spantype, batch_date, span_us,
        row_number() OVER in_order = 1 AS is_first,
        coalesce(if(lag(spantype) OVER in_order = 3, span_us, 0), 0) AS booked_us
    FROM increment_rows
    WHERE imono IS NOT NULL AND cutoff IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY batch_date, imono ORDER BY reporttime, eventid, spantype, span_us
    )
),
runs AS (SELECT DISTINCT batch_date AS run, cutoff FROM increment_rows WHERE cutoff IS NOT NULL)
SELECT
    *,
    (
        SELECT min(run) FROM runs
        WHERE (run <= batch_date) IS NOT TRUE AND (reporttime < cutoff) IS NOT TRUE
    ) AS removed_on
FROM entered
