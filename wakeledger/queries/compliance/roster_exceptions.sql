-- Reported names that the same run's roster does not have for the vessel.
WITH names AS (
    SELECT DISTINCT
        *,
        translate(
            trim(vessel_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS loose_name
    FROM (
        SELECT batch_date, imono, vessel_name, false AS listed FROM consumption
        UNION ALL
        SELECT batch_date, imono, vessel_name, true FROM roster
    )
    WHERE imono IS NOT NULL
),
judged AS (
    SELECT
        c.batch_date,
        c.imono,
        c.vessel_name AS reported_name,
        CASE
            WHEN count(r.imono) = 0 THEN 'off_roster'
            WHEN bool_or(r.vessel_name = c.vessel_name) THEN NULL
            WHEN bool_or(r.loose_name = c.loose_name) THEN 'name_variant'
            ELSE 'name_unknown'
        END AS issue
    FROM names c LEFT JOIN names r ON r.listed AND r.batch_date = c.batch_date AND r.imono = c.imono
    WHERE NOT c.listed
    GROUP BY c.batch_date, c.imono, c.vessel_name
)
SELECT
    imono, reported_name, issue,
    count(*) AS batches,
    min(batch_date) AS first_batch,
    max(batch_date) AS last_batch
FROM judged WHERE issue IS NOT NULL
GROUP BY ALL
