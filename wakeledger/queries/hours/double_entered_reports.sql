-- Reports at the same time as their predecessor: copies of an earlier one, or conflicts.
-- uses: booked_reports
SELECT
    eventid, imono, reporttime,
    if(original < eventid, original, previous_eventid) AS previous_eventid,
    if(original < eventid, 'copy', 'conflict') AS kind,
    booked_us / 3.6e9 AS surplus_hours
FROM (
    SELECT
        *,
        min(eventid) OVER (PARTITION BY imono, reporttime, eventtype, span_us, spantype) AS original
    FROM booked_reports
)
WHERE reporttime = last_time
