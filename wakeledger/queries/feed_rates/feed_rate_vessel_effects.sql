-- Vessel levels after ten alternating fits of levels and load effects.
-- uses: wanted_reports, mean_feed_rates, engine_outputs
WITH RECURSIVE fits AS (
    SELECT 1 AS fit, imono, floor(output / 10) AS band, rate, 0::DOUBLE AS effect
    FROM wanted_reports
    JOIN mean_feed_rates USING (imono, reporttime)
    JOIN engine_outputs USING (eventid)
    UNION ALL
    SELECT fit + 1, imono, band, rate, avg(rate - vessel_level) OVER (PARTITION BY band)
    FROM (SELECT *, avg(rate - effect) OVER (PARTITION BY imono) AS vessel_level FROM fits)
    WHERE fit < 10
)
SELECT
    imono,
    count(*) AS reports,
    avg(rate) AS mean_feed_rate,
    avg(rate - effect) AS adjusted_feed_rate
FROM fits WHERE fit = 10
GROUP BY imono
