-- The raw consumption rows with their two instants, six flags and failing columns.
-- uses: dated_consumption
WITH parsed AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(
                t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})? [+-]\d\d:?[0-5]\d'
            ) THEN timezone(
                'UTC',
                try_cast(left(regexp_replace(t, ' [+-].*', ''), 26) AS TIMESTAMP)
                - to_minutes(
                    if(contains(t, '+'), 1, -1)
                    * (60 * split_part(t, ' ', 3)[2:3]::INTEGER + right(t, 2)::INTEGER)
                )
            ) END
            FOR t IN [event_datetime, span_time]
        ] AS instants,
        [
            CASE
                WHEN lower(coalesce(t, '')) IN ('false', 'null', 'nan', '') THEN 0
                WHEN lower(t) = 'true' THEN 1
                WHEN regexp_full_match(t, '\d(\.0)?') THEN left(t, 1)::INTEGER
            END
            FOR t IN [is_dg1_used, is_dg2_used, is_dg3_used, is_dg4_used, is_dg5_used, is_dg6_used]
        ] AS flags
    FROM dated_consumption
)
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN voyage_id IS NULL THEN 'voyage_id' END,
        CASE WHEN vessel_id IS NULL THEN 'vessel_id' END,
        CASE WHEN machine_id IS NULL THEN 'machine_id' END,
        CASE WHEN event_datetime <> '' AND instants[1] IS NULL THEN 'event_datetime' END,
        CASE WHEN span_time <> '' AND instants[2] IS NULL THEN 'span_time' END,
        CASE WHEN event_date <> '' AND event_day IS NULL THEN 'event_date' END,
        CASE WHEN flags[1] IS NULL THEN 'is_dg1_used' END,
        CASE WHEN flags[2] IS NULL THEN 'is_dg2_used' END,
        CASE WHEN flags[3] IS NULL THEN 'is_dg3_used' END,
        CASE WHEN flags[4] IS NULL THEN 'is_dg4_used' END,
        CASE WHEN flags[5] IS NULL THEN 'is_dg5_used' END,
        CASE WHEN flags[6] IS NULL THEN 'is_dg6_used' END
    ) AS bad_columns
FROM parsed
