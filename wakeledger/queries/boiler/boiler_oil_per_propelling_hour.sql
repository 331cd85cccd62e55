-- Boiler tonnes from one feed beside propelling hours from the other, by vessel and month.
-- uses: burnt_lines, monthly_propelling_hours
SELECT imono, month_start, boiler_tonnes, hours, boiler_tonnes / nullif(hours, 0) AS tonnes_per_hour
FROM (SELECT imono, month_start, sum(tonnes) AS boiler_tonnes FROM burnt_lines GROUP BY ALL)
FULL JOIN monthly_propelling_hours USING (imono, month_start)
