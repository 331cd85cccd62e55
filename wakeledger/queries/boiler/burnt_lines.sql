-- The latest version of each boiler history line that says how much oil it burnt.
-- uses: measured_lines
SELECT *, date_trunc('month', event_date)::DATE AS month_start, rate * span / 24 AS tonnes
FROM measured_lines
WHERE is_boiler AND isfinite(rate) AND rate >= 0 AND span IS NOT NULL
    AND event_id IS NOT NULL AND imono IS NOT NULL AND event_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY imono, event_id, oil_name
    ORDER BY
        batch_date DESC, rate DESC, span DESC, event_date DESC,
        (seawater_temperature > 25 AND ave_output > 40) IS TRUE DESC
) = 1
