-- The increments typed, with their spans in microseconds and their cutoffs.
WITH typed AS (
    SELECT
        batch_date,
        eventid,
        imono,
        CASE WHEN regexp_full_match(
            reporttime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        ) THEN try_cast(reporttime AS TIMESTAMP) END AS reporttime,
        spantype,
        CASE WHEN regexp_full_match(
            spantime, '(\d{4}-\d\d-\d\d )?([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        ) THEN try_cast(
            if(contains(spantime, ' '), spantime, '2000-01-01 ' || spantime) AS TIMESTAMP
        )::TIME END AS span
    FROM report_increments
)
SELECT
    * EXCLUDE (span),
    if(span = TIME '00:00:00', 86400000000, epoch_us(span)) AS span_us,
    min(reporttime) FILTER (imono IS NOT NULL) OVER (PARTITION BY batch_date) AS cutoff
FROM typed
