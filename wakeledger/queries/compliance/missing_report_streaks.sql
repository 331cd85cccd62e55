-- Runs of consecutive days with an expected report that never came.
-- uses: expected_reports
WITH missed AS (
    SELECT
        *,
        expected_day - (row_number() OVER (PARTITION BY imono ORDER BY expected_day))::INTEGER
            AS streak
    FROM (SELECT DISTINCT imono, expected_day FROM expected_reports WHERE days_late IS NULL)
)
SELECT
    imono,
    min(expected_day) AS first_day,
    max(expected_day) AS last_day,
    count(*)::INTEGER AS days,
    max(expected_day) = (SELECT max(batch_date) - 1 FROM roster) AS ongoing
FROM missed
GROUP BY imono, streak
