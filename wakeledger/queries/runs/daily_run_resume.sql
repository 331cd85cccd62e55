-- What undisturbed runs would have stored.
-- uses: compliance_ledger, boiler_history
SELECT
    batch_date,
    count(*) FILTER (kind = 'ledger') AS ledger_rows,
    count(*) FILTER (kind = 'boiler') AS boiler_rows,
    count(*) FILTER (kind = 'consumption') AS archived_rows,
    true AS completed
FROM (
    SELECT batch_date, 'consumption' AS kind FROM consumption
    UNION ALL SELECT batch_date, 'roster' FROM roster
    UNION ALL SELECT batch_date, 'ledger' FROM compliance_ledger
    UNION ALL SELECT batch_date, 'boiler' FROM boiler_history
)
GROUP BY batch_date
