-- The ten highest mean boiler rates of each division and month.
-- uses: measured_lines
WITH vessels AS (
    SELECT
        division,
        date_trunc('month', event_date)::DATE AS month_start,
        imono,
        count(*) AS readings,
        avg(rate) AS mean_rate
    FROM measured_lines
    WHERE is_boiler AND isfinite(rate)
        AND division IS NOT NULL AND imono IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    division,
    month_start,
    (row_number() OVER (peers ORDER BY round(mean_rate, 9) DESC, imono))::INTEGER AS rank_no,
    imono,
    readings,
    mean_rate,
    sum(mean_rate * readings) OVER peers / sum(readings) OVER peers AS division_mean
FROM vessels
WINDOW peers AS (PARTITION BY division, month_start)
QUALIFY rank_no <= 10
