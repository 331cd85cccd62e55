-- The valid consumption rows, typed.
-- uses: checked_consumption
SELECT
    nullif(event_id, '') AS event_id,
    voyage_id,
    nullif(voyage_no, '') AS voyage_no,
    vessel_id,
    nullif(vessel_name, '') AS vessel_name,
    imono,
    nullif(division, '') AS division,
    instants[1] AS event_datetime,
    event_day AS event_date,
    nullif(event_name, '') AS event_name,
    nullif(span_name, '') AS span_name,
    instants[2] AS span_time,
    nullif(span_time2, '') AS span_time2,
    nullif(is_wind_direction_na, '') AS is_wind_direction_na,
    nullif(is_swell_direction_na, '') AS is_swell_direction_na,
    if(isnan(seawater_temperature), NULL, seawater_temperature) AS seawater_temperature,
    flags[1] AS is_dg1_used,
    flags[2] AS is_dg2_used,
    flags[3] AS is_dg3_used,
    flags[4] AS is_dg4_used,
    flags[5] AS is_dg5_used,
    flags[6] AS is_dg6_used,
    if(isnan(ave_output), NULL, ave_output) AS ave_output,
    machine_id,
    nullif(machine_name, '') AS machine_name,
    nullif(oil_name, '') AS oil_name,
    if(isnan(oil_consumption_rate), NULL, oil_consumption_rate) AS oil_consumption_rate,
    nullif(remarks, '') AS remarks,
    string_split(nullif(span_time2, ''), ' ')[1] AS span_time3,
    batch_date
FROM checked_consumption
WHERE bad_columns = ''
