-- The version of each report in each increment.
-- uses: increment_import
SELECT * FROM increment_import
WHERE imono IS NOT NULL AND reporttime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY batch_date, eventid ORDER BY reporttime, imono, spantype, span_hours
) = 1
