-- The machines of each vessel, name and day over all deliveries.
-- uses: dated_consumption
SELECT
    imono,
    vessel_name,
    event_day AS event_date,
    count(DISTINCT machine_id) AS machine_count,
    if(count(machine_id) > 0, 'ok', 'missing') AS report_status,
    min(batch_date) AS first_batch,
    max(batch_date) AS last_batch
FROM dated_consumption
WHERE imono IS NOT NULL AND vessel_name IS NOT NULL AND event_day IS NOT NULL
GROUP BY imono, vessel_name, event_day
