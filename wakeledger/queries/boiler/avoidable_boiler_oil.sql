-- By vessel and month, the boiler tonnes burnt above all three thresholds.
-- uses: burnt_lines
SELECT
    imono,
    month_start,
    sum(tonnes) AS boiler_tonnes,
    sum(if(seawater_temperature > 25 AND ave_output > 40 AND rate > 0.5, tonnes, 0))
        AS avoidable_tonnes,
    avoidable_tonnes / nullif(boiler_tonnes, 0) AS avoidable_share
FROM burnt_lines
GROUP BY imono, month_start
