-- For each event, its greatest qualifying rate in the first batch that had one.
SELECT imono, event_id, batch_date, oil_consumption_rate
FROM consumption
WHERE imono IS NOT NULL AND event_id IS NOT NULL AND span_name = 'Propelling' AND machine_id = 6
    AND seawater_temperature > 25 AND NOT isnan(seawater_temperature)
    AND ave_output > 40 AND NOT isnan(ave_output)
    AND oil_consumption_rate > 0.5 AND NOT isnan(oil_consumption_rate)
QUALIFY row_number() OVER (
    PARTITION BY imono, event_id ORDER BY batch_date, oil_consumption_rate DESC
) = 1
