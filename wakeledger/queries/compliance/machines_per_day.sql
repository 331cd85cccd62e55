-- The number of distinct machines by run, vessel, reported name and event date.
-- uses: dated_consumption
SELECT
    batch_date,
    imono,
    vessel_name AS reported_name,
    event_day AS event_date,
    count(DISTINCT machine_id) AS machine_count
FROM dated_consumption
WHERE imono IS NOT NULL AND vessel_name IS NOT NULL AND event_day IS NOT NULL
GROUP BY batch_date, imono, vessel_name, event_day
