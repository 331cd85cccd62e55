-- The history after the extract of 2024-01-04 has been spliced into the opening one.
-- uses: enriched_reports, opening_rows
WITH extracted AS (
    SELECT * EXCLUDE (entered_at), true AS is_new FROM enriched_reports
    WHERE reporttime >= TIMESTAMP '2024-01-01' AND imono IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY imono
        ORDER BY
            reporttime, eventid, vesselname, vessel_kind, shipyard, ownership, charterer,
            delivery_date, ship_management, me_name, me_type, spantime, spantype, aveoutput,
            feed_rate, prop_hours
    ) AS place
    FROM (
        SELECT * FROM extracted
        UNION ALL BY NAME
        SELECT * FROM opening_rows
        WHERE reporttime < (SELECT min(reporttime) FROM extracted)
            OR NOT EXISTS (SELECT 1 FROM extracted)
    )
),
linked AS (
    SELECT
        *,
        lag(if(is_new, spantype, NULL)) OVER (PARTITION BY imono ORDER BY place) AS last_span_type,
        if(spantime::TIME = TIME '00:00:00', 86400000000, epoch_us(spantime::TIME)) AS span_us
    FROM placed
),
booked AS (SELECT *, coalesce(booked_us, if(last_span_type = 3, span_us, 0), 0) AS us FROM linked)
SELECT
    imono, vesselname, vessel_kind, shipyard, ownership, charterer, delivery_date, ship_management,
    me_name, me_type, reporttime, spantime, spantype, eventid, aveoutput, feed_rate, last_span_type,
    CASE
        WHEN is_new IS NULL THEN prop_hours
        WHEN us = 86400000000 THEN '24:00:00'
        WHEN us > 0 THEN replace(strftime(spantime, '%H:%M:%S.%f'), '.000000', '')
    END AS prop_hours,
    us / 3.6e9 AS hours,
    sum(us) OVER (PARTITION BY imono ORDER BY place) / 3.6e9 AS cumulative_hours
FROM booked
