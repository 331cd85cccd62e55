-- From each inspection, the first report whose total is at least 250 hours higher.
-- uses: booked_reports
WITH RECURSIVE services AS (
    SELECT DISTINCT
        imono,
        0::BIGINT AS service_no,
        0::BIGINT AS place,
        0::BIGINT AS total_us,
        0::DOUBLE AS hours_since_last,
        0::BIGINT AS reports_since_last
    FROM booked_reports
    UNION ALL
    SELECT
        s.imono,
        s.service_no + 1,
        min(r.place),
        min(r.total_us),
        min(r.total_us - s.total_us) / 3.6e9,
        min(r.place - s.place)
    FROM services s
    JOIN booked_reports r ON r.imono = s.imono AND r.total_us >= s.total_us + 250 * 3600000000
    WHERE r.reporttime IS NOT NULL
    GROUP BY s.imono, s.service_no
)
SELECT imono, service_no, eventid, reporttime, hours_since_last, reports_since_last
FROM services JOIN booked_reports USING (imono, place)
