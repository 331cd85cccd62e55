-- Readings outside what is physically plausible, by vessel, table and issue.
SELECT
    imono, source_name, issue,
    count(*) AS readings,
    min(reading) AS lowest,
    max(reading) AS highest
FROM (
    SELECT imono, 'engine_info' AS source_name, 'output_in_kilowatts' AS issue, aveoutput AS reading
    FROM engine_info JOIN noon_reports USING (eventid) WHERE aveoutput > 110
    UNION ALL
    SELECT imono, 'feed_rate', 'feed_rate_not_positive', qa FROM feed_rate WHERE qa <= 0
    UNION ALL
    SELECT imono, 'feed_rate', 'feed_rate_tenfold', qa FROM feed_rate WHERE qa > 5
    UNION ALL
    SELECT imono, 'consumption', 'output_in_kilowatts', ave_output
    FROM consumption WHERE ave_output > 110
    UNION ALL
    SELECT imono, 'consumption', 'temperature_in_fahrenheit', seawater_temperature
    FROM consumption WHERE seawater_temperature > 40
    UNION ALL
    SELECT imono, 'consumption', 'oil_rate_negative', oil_consumption_rate
    FROM consumption WHERE oil_consumption_rate < 0
    UNION ALL
    SELECT imono, 'consumption', 'oil_rate_tenfold', oil_consumption_rate AS rate
    FROM consumption
    WHERE isfinite(rate) AND rate > 0
        AND imono IS NOT NULL AND machine_id IS NOT NULL AND span_name IS NOT NULL
    QUALIFY rate > 7 * median(rate) OVER (PARTITION BY imono, machine_id, span_name)
)
WHERE NOT isnan(reading)
GROUP BY ALL
