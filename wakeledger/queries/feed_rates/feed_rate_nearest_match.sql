-- Each report's nearest finite reading within 30 minutes.
-- uses: wanted_reports
SELECT
    r.eventid,
    r.imono,
    r.reporttime,
    f.reporttime AS feed_time,
    f.qa AS feed_rate,
    CASE
        WHEN f.qa IS NULL THEN 'none'
        WHEN f.reporttime = r.reporttime THEN 'exact'
        ELSE 'near'
    END AS match_type
FROM wanted_reports r
LEFT JOIN feed_rate f
    ON f.imono = r.imono AND isfinite(f.qa)
    AND f.reporttime BETWEEN r.reporttime - INTERVAL 30 MINUTE AND r.reporttime + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY r.eventid
    ORDER BY abs(epoch_us(f.reporttime) - epoch_us(r.reporttime)), f.reporttime, f.qa
) = 1
