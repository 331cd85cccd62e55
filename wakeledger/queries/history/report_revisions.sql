-- The differences between each increment and the one before it.
-- uses: report_versions
WITH steps AS (
    SELECT
        batch_date AS run,
        cutoff AS run_cutoff,
        lag(batch_date) OVER (ORDER BY batch_date) AS eve
    FROM (SELECT DISTINCT batch_date, cutoff FROM report_versions)
    QUALIFY eve IS NOT NULL
)
SELECT
    run AS batch_date,
    v.eventid,
    CASE
        WHEN earlier.eventid IS NOT NULL THEN 'corrected'
        WHEN v.reporttime < eve THEN 'late'
        ELSE 'new'
    END AS change_type,
    v.imono, v.reporttime, v.spantype, v.span_hours
FROM steps
JOIN report_versions v ON v.batch_date = run
LEFT JOIN report_versions earlier ON earlier.batch_date = eve AND earlier.eventid = v.eventid
WHERE (v.reporttime, v.imono, v.spantype, v.span_hours)
    IS DISTINCT FROM (earlier.reporttime, earlier.imono, earlier.spantype, earlier.span_hours)
UNION ALL
SELECT run, v.eventid, 'deleted', v.imono, v.reporttime, v.spantype, v.span_hours
FROM steps
JOIN report_versions v ON v.batch_date = eve AND v.reporttime >= run_cutoff
ANTI JOIN report_versions later ON later.batch_date = run AND later.eventid = v.eventid
