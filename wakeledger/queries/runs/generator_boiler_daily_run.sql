-- What each run archives, stores and rejects.
-- uses: compliance_ledger, consumption_quarantine, boiler_history
SELECT
    batch_date,
    count(*) FILTER (kind = 'consumption') AS consumption_rows,
    count(*) FILTER (kind = 'roster') AS roster_rows,
    count(*) FILTER (kind = 'voyage') AS voyage_rows,
    count(*) FILTER (kind IN ('ok', 'missing')) AS ledger_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'rejected') AS rejected_rows,
    count(*) FILTER (kind = 'boiler') AS boiler_rows,
    (sum(boiler_rows) OVER (ORDER BY batch_date))::BIGINT AS boiler_rows_to_date
FROM (
    SELECT batch_date, 'consumption' AS kind FROM consumption
    UNION ALL SELECT batch_date, 'roster' FROM roster
    UNION ALL SELECT batch_date, 'voyage' FROM active_voyages
    UNION ALL SELECT batch_date, report_status FROM compliance_ledger
    UNION ALL SELECT batch_date, 'rejected' FROM consumption_quarantine
    UNION ALL SELECT batch_date, 'boiler' FROM boiler_history
)
GROUP BY batch_date
