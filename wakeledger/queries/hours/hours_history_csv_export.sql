-- The rebuilt history, numbered in export order, with its times as text.
-- uses: propelling_hours_rebuild
SELECT
    row_number() OVER (ORDER BY imono, h.reporttime NULLS LAST, eventid) AS line_no,
    imono,
    eventid,
    replace(strftime(h.reporttime, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS reporttime,
    spantype,
    last_span_type,
    prop_hours,
    hours,
    cumulative_hours
FROM propelling_hours_rebuild h
