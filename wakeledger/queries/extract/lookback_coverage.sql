-- For each lookback, the reports whose delay in calendar days exceeds it.
-- uses: wanted_reports
WITH delays AS (
    SELECT eventid, imono, entered_at::DATE - reporttime::DATE AS delay
    FROM wanted_reports WHERE reporttime IS NOT NULL
)
SELECT
    n::INTEGER AS lookback_days,
    count(eventid) AS reports,
    count(*) FILTER (delay > n) AS missed_reports,
    count(DISTINCT imono) FILTER (delay > n) AS vessels_affected,
    count(*) FILTER (delay <= n) / nullif(count(eventid), 0) AS covered_share
FROM range(15) lookbacks(n) LEFT JOIN delays ON true
GROUP BY n
