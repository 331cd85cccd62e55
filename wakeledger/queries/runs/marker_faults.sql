-- The batches whose markers and rows do not agree.
SELECT
    feed,
    batch_date,
    count(marker_id) AS markers,
    count(*) - count(marker_id) AS row_count,
    CASE
        WHEN batch_date IS NULL THEN 'no_date'
        WHEN markers = 0 THEN 'no_marker'
        WHEN row_count = 0 THEN 'no_rows'
        WHEN markers > 1 THEN 'repeated'
    END AS issue
FROM (
    SELECT feed, batch_date, marker_id FROM run_markers WHERE feed IN ('control', 'increment')
    UNION ALL SELECT 'control', batch_date, NULL FROM consumption
    UNION ALL SELECT 'increment', batch_date, NULL FROM report_increments
)
GROUP BY feed, batch_date
HAVING issue IS NOT NULL
