-- The invalid consumption rows with their reasons.
-- uses: checked_consumption
SELECT batch_date, event_id, imono, machine_id, oil_name, event_datetime, event_date, bad_columns
FROM checked_consumption
WHERE bad_columns <> ''
