-- The counted steps of both daily jobs.
-- uses: checked_consumption, increment_rows
WITH deliveries AS (
    SELECT
        batch_date,
        count(*) AS delivered,
        count(*) FILTER (bad_columns <> '') AS rejected,
        count(*) FILTER (bad_columns = '' AND span_name = 'Propelling' AND machine_id = 6) AS boiler
    FROM checked_consumption GROUP BY batch_date
),
increments AS (
    SELECT batch_date, count(*) AS delivered, count(imono) AS named, count(cutoff) > 0 AS has_cutoff
    FROM increment_rows GROUP BY batch_date
)
SELECT
    'generator_boiler' AS job,
    batch_date AS run_date,
    unnest(['read', 'validate', 'append']) AS step,
    unnest([delivered, delivered - rejected, boiler]) AS row_count,
    unnest(['ok', if(rejected > 0, 'warning', 'ok'), 'ok']) AS outcome,
    unnest([NULL, 'invalid rows: ' || nullif(rejected, 0), NULL]) AS message
FROM deliveries
UNION ALL
SELECT
    'propelling_hours',
    batch_date,
    unnest(['read', 'splice']),
    unnest([delivered, if(has_cutoff, named, 0)]),
    unnest(['ok', if(has_cutoff, 'ok', 'failed')]),
    unnest([NULL, if(has_cutoff, NULL, 'no row has both a vessel and a readable time')])
FROM increments
