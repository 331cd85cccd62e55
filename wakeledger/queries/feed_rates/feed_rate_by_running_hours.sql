-- The hours-weighted feed rate by engine type and by bands of total hours and output.
-- uses: booked_reports, mean_feed_rates, engine_outputs, engine_types
SELECT
    me_type,
    total_us // (250 * 3600000000) * 250 AS hours_band,
    floor(output / 10)::BIGINT * 10 AS output_band,
    count(*) AS reports,
    count(DISTINCT imono) AS vessels,
    sum(booked_us) / 3.6e9 AS hours,
    sum(rate * booked_us) / sum(booked_us) AS mean_feed_rate
FROM booked_reports
JOIN mean_feed_rates USING (imono, reporttime)
LEFT JOIN engine_outputs USING (eventid)
LEFT JOIN engine_types USING (imono)
WHERE booked_us > 0
GROUP BY ALL
