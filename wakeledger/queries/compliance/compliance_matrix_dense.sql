-- The cells of every listed vessel on every day from the first reported to the last.
-- uses: compliance_ledger
WITH listed AS (
    SELECT * FROM compliance_ledger
    WHERE division IS NOT NULL AND imono IS NOT NULL AND vessel_name IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS event_date
    FROM listed
),
grid AS (
    SELECT division, imono, vessel_name, event_date, coalesce(min(report_status), 'missing') AS cell
    FROM (SELECT DISTINCT division, imono, vessel_name FROM listed)
    LEFT JOIN calendar ON true
    LEFT JOIN listed USING (division, imono, vessel_name, event_date)
    GROUP BY ALL
)
SELECT
    division, imono, vessel_name,
    coalesce(string_agg(strftime(event_date, '%d-%m-%Y=') || cell, ',' ORDER BY event_date), '')
        AS cells,
    count(event_date) FILTER (cell = 'ok') AS ok_days,
    count(event_date) FILTER (cell = 'missing') AS missing_days
FROM grid
GROUP BY ALL
