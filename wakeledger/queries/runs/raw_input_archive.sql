-- The rows and the different rows of each input, under the day before their run.
SELECT
    source_name,
    batch_date - 1 AS archive_date,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows
FROM (
    SELECT 'consumption' AS source_name, *, count(*) AS copies FROM consumption GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'roster' AS source_name, *, count(*) AS copies FROM roster GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'active_voyages' AS source_name, *, count(*) AS copies FROM active_voyages GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'report_increments' AS source_name, *, count(*) AS copies
    FROM report_increments GROUP BY ALL
)
GROUP BY ALL
