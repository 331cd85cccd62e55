-- Runs of consecutive reports that each follow a propelling one.
-- uses: booked_reports, engine_outputs
WITH under_way AS (
    SELECT *, place - row_number() OVER (PARTITION BY imono ORDER BY place) AS leg
    FROM booked_reports LEFT JOIN engine_outputs USING (eventid)
    WHERE reporttime IS NOT NULL AND last_span_type = 3
)
SELECT
    imono,
    row_number() OVER (PARTITION BY imono ORDER BY leg) AS leg_no,
    min(last_time) AS start_time,
    max(reporttime) AS end_time,
    count(*) AS reports,
    sum(booked_us) / 3.6e9 AS hours,
    sum(output * booked_us) / nullif(sum(booked_us) FILTER (output IS NOT NULL), 0) AS mean_output,
    arg_max(spantype IS NOT DISTINCT FROM 3, place) AS ongoing
FROM under_way
GROUP BY imono, leg
