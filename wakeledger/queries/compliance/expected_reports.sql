-- Each report that the roster expects, with the run that first delivered it, if any.
-- uses: dated_consumption
SELECT
    r.division,
    r.imono,
    r.batch_date - 1 AS expected_day,
    min(c.batch_date) - r.batch_date AS days_late
FROM roster r
LEFT JOIN dated_consumption c
    ON c.imono = r.imono AND c.event_day = r.batch_date - 1 AND c.machine_id IS NOT NULL
WHERE r.imono IS NOT NULL
GROUP BY r.division, r.imono, r.batch_date
