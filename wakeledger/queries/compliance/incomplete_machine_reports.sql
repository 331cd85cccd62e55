-- Reporting days without a machine that the vessel reports on nine days in ten.
-- uses: dated_consumption
WITH seen AS (
    SELECT DISTINCT imono, event_day AS event_date, machine_id FROM dated_consumption
    WHERE imono IS NOT NULL AND event_day IS NOT NULL AND machine_id IS NOT NULL
),
reporting_days AS (
    SELECT *, count(*) OVER (PARTITION BY imono) AS vessel_days
    FROM (SELECT DISTINCT imono, event_date FROM seen)
),
machines AS (SELECT imono, machine_id, count(*) AS machine_days FROM seen GROUP BY ALL)
SELECT imono, event_date, machine_id, machine_days, vessel_days
FROM reporting_days JOIN machines USING (imono) ANTI JOIN seen USING (imono, event_date, machine_id)
WHERE 10 * machine_days >= 9 * vessel_days
