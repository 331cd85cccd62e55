-- Hours and tonnes by voyage, machine and oil, over the latest version of each line.
WITH spans AS (
    SELECT
        *,
        oil_consumption_rate AS rate,
        try_cast(span_time2[1:2] AS INTEGER) + try_cast(span_time2[4:5] AS INTEGER) / 60 AS span,
        span_name IS NOT DISTINCT FROM 'Propelling' AS propelling
    FROM consumption
    WHERE voyage_id IS NOT NULL AND event_id IS NOT NULL AND machine_id IS NOT NULL
        AND isfinite(oil_consumption_rate) AND oil_consumption_rate >= 0
        AND regexp_full_match(split_part(span_time2, ' ', 1), '\d\d:[0-5]\d')
    QUALIFY row_number() OVER (
        PARTITION BY voyage_id, event_id, machine_id, oil_name
        ORDER BY batch_date DESC, rate DESC, span DESC, propelling DESC
    ) = 1
)
SELECT
    voyage_id,
    machine_id,
    oil_name,
    count(*) AS events,
    sum(span) AS hours,
    sum(rate * span / 24) AS tonnes,
    sum(if(propelling, rate * span / 24, 0)) AS propelling_tonnes
FROM spans
GROUP BY ALL
