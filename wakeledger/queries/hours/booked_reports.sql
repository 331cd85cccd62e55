-- Each vessel's reports with their predecessor, and the microseconds that they state and book.
-- uses: wanted_reports
WITH linked AS (
    SELECT
        *,
        lag(spantype) OVER in_order AS last_span_type,
        lag(reporttime) OVER in_order AS last_time,
        lag(eventid) OVER in_order AS previous_eventid,
        if(spantime::TIME = TIME '00:00:00', 86400000000, epoch_us(spantime::TIME)) AS span_us
    FROM wanted_reports
    WHERE imono IS NOT NULL
    WINDOW in_order AS (PARTITION BY imono ORDER BY reporttime NULLS LAST, eventid)
),
booked AS (SELECT *, coalesce(if(last_span_type = 3, span_us, 0), 0) AS booked_us FROM linked)
SELECT
    *,
    row_number() OVER in_order AS place,
    (sum(booked_us) OVER in_order)::BIGINT AS total_us
FROM booked
WINDOW in_order AS (PARTITION BY imono ORDER BY reporttime NULLS LAST, eventid)
