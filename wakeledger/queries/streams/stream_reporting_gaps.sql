-- The stretches of more than 48 hours between a vessel's reports, or up to 2024-04-01.
-- uses: wanted_reports
WITH stretches AS (
    SELECT
        imono,
        reporttime AS gap_start,
        lead(reporttime) OVER (PARTITION BY imono ORDER BY reporttime) AS gap_end
    FROM wanted_reports WHERE imono IS NOT NULL AND reporttime < TIMESTAMP '2024-04-01'
)
SELECT
    *,
    (epoch_us(coalesce(gap_end, TIMESTAMP '2024-04-01')) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM stretches WHERE gap_hours > 48
