-- Every roster row with the days that its vessel reported in the same run.
-- uses: machines_per_day
SELECT
    batch_date, imono, vessel_name, division, reported_name, event_date, machine_count,
    if(machine_count > 0, 'ok', 'missing') AS report_status
FROM roster LEFT JOIN machines_per_day USING (batch_date, imono)
