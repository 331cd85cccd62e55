-- Boiler figures by division for the seven windows that hold each row's UTC date.
-- uses: boiler_history
SELECT
    window_start,
    division,
    count(*) AS readings,
    count(*) FILTER (rate > 0.5) AS firing_readings,
    avg(rate) AS mean_rate,
    max(rate) AS max_rate
FROM (
    SELECT
        timezone('UTC', event_datetime)::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start,
        division,
        oil_consumption_rate AS rate
    FROM boiler_history WHERE event_datetime IS NOT NULL AND isfinite(oil_consumption_rate)
)
GROUP BY ALL
