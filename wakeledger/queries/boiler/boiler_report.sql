-- The boiler history in the report's 15 columns.
-- uses: measured_lines
SELECT
    voyage_no, division, imono, vessel_name,
    replace(strftime(timezone('UTC', event_datetime), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')
        AS event_datetime,
    strftime(event_date, '%d-%m-%Y') AS event_date,
    event_name, span_name,
    span_time2 AS span_time,
    seawater_temperature, machine_name, dg_using, ave_output, oil_name, oil_consumption_rate
FROM measured_lines WHERE is_boiler
