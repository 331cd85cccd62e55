-- Each vessel's readings after every pass that removed an outlier; the last pass counts.
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, imono, oil_consumption_rate AS rate FROM consumption
    WHERE imono IS NOT NULL AND span_name = 'Propelling' AND machine_id = 6
        AND isfinite(oil_consumption_rate)
    UNION ALL
    SELECT pass + 1, imono, rate
    FROM (
        SELECT *, abs(rate - avg(rate) OVER vessel) > 3 * stddev_pop(rate) OVER vessel + 1e-9 AS far
        FROM passes WINDOW vessel AS (PARTITION BY imono)
    )
    QUALIFY bool_or(far) OVER (PARTITION BY imono) AND NOT far
)
SELECT
    imono,
    max(count(*)) OVER (PARTITION BY imono) AS readings,
    count(*) AS kept,
    pass AS rounds,
    avg(rate) AS baseline_rate,
    avg(rate) + 3 * stddev_pop(rate) AS upper_limit
FROM passes
GROUP BY imono, pass
QUALIFY pass = max(pass) OVER (PARTITION BY imono)
