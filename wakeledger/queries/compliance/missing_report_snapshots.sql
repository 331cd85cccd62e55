-- Before each run, the missing rows of all earlier runs.
-- uses: compliance_ledger
SELECT run - 1 AS snapshot_date, division, count(*) AS row_count, count(DISTINCT imono) AS vessels
FROM (SELECT DISTINCT batch_date AS run FROM roster)
JOIN compliance_ledger ON batch_date < run AND report_status = 'missing'
GROUP BY ALL
