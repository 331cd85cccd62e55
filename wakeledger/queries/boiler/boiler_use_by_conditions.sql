-- Boiler rates by bands of temperature and output and by generators in use.
-- uses: measured_lines
SELECT
    try_cast(floor(seawater_temperature / 5) AS BIGINT) * 5 AS temperature_band,
    try_cast(floor(ave_output / 10) AS BIGINT) * 10 AS output_band,
    dg_using,
    count(*) AS readings,
    count(DISTINCT imono) AS vessels,
    avg(rate) AS mean_rate,
    max(rate) AS max_rate,
    count(*) FILTER (rate > 0.5) / count(*) AS firing_share
FROM measured_lines WHERE is_boiler AND isfinite(rate)
GROUP BY ALL
