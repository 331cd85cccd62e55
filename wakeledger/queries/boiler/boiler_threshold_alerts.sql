-- The boiler history rows above all three bounds.
-- uses: measured_lines
SELECT
    batch_date, event_id, imono, vessel_name, event_datetime, event_date, seawater_temperature,
    ave_output, dg_using, oil_name, oil_consumption_rate
FROM measured_lines
WHERE is_boiler AND seawater_temperature > 25 AND ave_output > 40 AND rate > 0.5
