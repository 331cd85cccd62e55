-- Reports whose stated and elapsed time differ by more than an hour.
-- uses: booked_reports
SELECT
    eventid,
    imono,
    previous_eventid,
    span_us / 3.6e9 AS stated_hours,
    elapsed_us / 3.6e9 AS elapsed_hours,
    if(elapsed_us > span_us, 'gap', 'overlap') AS issue,
    last_span_type IS NOT DISTINCT FROM 3 AS propelling
FROM (SELECT *, epoch_us(reporttime) - epoch_us(last_time) AS elapsed_us FROM booked_reports)
WHERE abs(elapsed_us - span_us) > 3600000000
