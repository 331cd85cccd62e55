-- Each report's latest version, withdrawn if a later increment should have held it.
-- uses: report_versions
SELECT
    eventid, imono, reporttime, spantype, span_hours,
    min(batch_date) OVER (PARTITION BY eventid) AS first_batch,
    batch_date AS last_batch,
    EXISTS (
        SELECT 1 FROM (SELECT DISTINCT batch_date, cutoff FROM report_versions) later
        WHERE later.batch_date > v.batch_date AND later.cutoff <= v.reporttime
    ) AS withdrawn
FROM report_versions v
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY eventid)
