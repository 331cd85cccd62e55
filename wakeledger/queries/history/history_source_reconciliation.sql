-- The reports of the increments' period on which history and database disagree.
-- uses: increment_rows, late_data_restatement, wanted_reports
WITH covered AS (SELECT min(cutoff) AS since, max(batch_date) AS till FROM increment_rows),
kept AS (
    SELECT * FROM late_data_restatement JOIN covered ON reporttime >= since AND reporttime < till
    WHERE batch_date IS NOT NULL
),
source AS (
    SELECT * FROM wanted_reports JOIN covered ON reporttime >= since AND reporttime < till
    WHERE imono IS NOT NULL
)
SELECT
    eventid,
    coalesce(min(s.imono), min(h.imono)) AS imono,
    CASE
        WHEN count(h.imono) = 0 THEN 'missing_in_history'
        WHEN count(s.imono) = 0 THEN 'missing_in_source'
        WHEN bool_or(
            (h.imono, h.reporttime, h.spantype) IS DISTINCT FROM (s.imono, s.reporttime, s.spantype)
        ) THEN 'differs'
        WHEN count(h.imono) > 1 THEN 'repeated'
    END AS issue,
    count(h.imono) AS history_rows
FROM kept h FULL JOIN source s USING (eventid)
GROUP BY eventid
HAVING issue IS NOT NULL
