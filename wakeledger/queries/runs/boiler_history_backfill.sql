-- Each run's boiler rows above the former thresholds, and without any.
-- uses: boiler_threshold_alerts, boiler_history
SELECT
    batch_date,
    count(*) FILTER (kind = 'archived') AS archived_rows,
    count(*) FILTER (kind = 'before') AS rows_before,
    count(*) FILTER (kind = 'after') AS rows_after,
    count(DISTINCT imono) FILTER (kind = 'before') AS vessels_before,
    count(DISTINCT imono) FILTER (kind = 'after') AS vessels_after
FROM (
    SELECT batch_date, imono, 'archived' AS kind FROM consumption
    UNION ALL
    SELECT batch_date, imono, 'before' FROM boiler_threshold_alerts
    UNION ALL
    SELECT batch_date, imono, 'after' FROM boiler_history
)
GROUP BY batch_date
