-- The vessel numbers that hold more than one per cent of a table's numbered rows.
SELECT
    source_name,
    imono,
    count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY source_name))::BIGINT AS total_rows
FROM (
    SELECT 'consumption' AS source_name, imono FROM consumption
    UNION ALL SELECT 'noon_reports', imono FROM noon_reports
    UNION ALL SELECT 'feed_rate', imono FROM feed_rate
)
WHERE imono IS NOT NULL
GROUP BY source_name, imono
QUALIFY 100 * estimated_rows > total_rows
