-- The hours of every report and the vessel's running total.
-- uses: booked_reports
SELECT
    eventid,
    imono,
    reporttime,
    spantype,
    last_span_type,
    CASE
        WHEN booked_us = 86400000000 THEN '24:00:00'
        WHEN booked_us > 0 THEN replace(strftime(spantime, '%H:%M:%S.%f'), '.000000', '')
    END AS prop_hours,
    booked_us / 3.6e9 AS hours,
    total_us / 3.6e9 AS cumulative_hours
FROM booked_reports
