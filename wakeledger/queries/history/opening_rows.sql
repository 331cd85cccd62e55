-- The opening history typed, with its durations in microseconds.
SELECT
    eventid,
    imono,
    vesselname,
    CASE
        WHEN regexp_full_match(reporttime, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(reporttime, '%d-%m-%Y %H:%M:%S')
        WHEN regexp_full_match(reporttime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(reporttime, '%Y-%m-%d %H:%M:%S')
    END AS reporttime,
    spantype,
    aveoutput,
    feedrate AS feed_rate,
    nullif(prophours, '') AS prop_hours,
    coalesce(
        (
            ('0' || part.d)::BIGINT * 86400 + try_cast(part.h AS BIGINT) * 3600
            + try_cast(part.m AS BIGINT) * 60 + try_cast(part.s AS BIGINT)
        ) * 1000000 + rpad(part.f, 6, '0')::BIGINT,
        0
    ) AS booked_us
FROM (
    SELECT *, regexp_extract(
        prophours,
        '^(?:(\d+) days )?(\d\d):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?$',
        ['d', 'h', 'm', 's', 'f']
    ) AS part
    FROM hours_history
)
