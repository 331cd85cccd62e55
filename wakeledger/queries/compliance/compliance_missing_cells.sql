-- A cell for each vessel and each date of the ledger's complete rows.
-- uses: compliance_ledger
WITH dated AS (
    SELECT * FROM compliance_ledger
    WHERE division IS NOT NULL AND vessel_name IS NOT NULL AND event_date IS NOT NULL
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT event_date) FROM dated)) AS event_date
    FROM (SELECT DISTINCT division, imono, vessel_name FROM dated)
)
SELECT
    division, imono, vessel_name, event_date,
    count(dated.report_status) AS ledger_rows,
    coalesce(min(dated.report_status), 'missing') AS report_status,
    min(dated.report_status) IS DISTINCT FROM 'ok' AS highlight
FROM grid LEFT JOIN dated USING (division, imono, vessel_name, event_date)
GROUP BY ALL
