-- What each increment removed and added, and the history that it left.
-- uses: increment_rows, spliced_rows
WITH runs AS (SELECT DISTINCT batch_date AS run, cutoff FROM increment_rows),
states AS (
    SELECT *, imono IS NOT NULL AND (removed_on <= run) IS NOT TRUE AS present
    FROM runs LEFT JOIN spliced_rows ON (batch_date > run) IS NOT TRUE
)
SELECT
    run AS batch_date,
    cutoff,
    count(*) FILTER (removed_on = run) AS rows_removed,
    count(*) FILTER (states.batch_date = run) AS rows_added,
    count(*) FILTER (present) AS total_rows,
    count(DISTINCT imono) FILTER (present) AS vessels,
    coalesce(sum(booked_us) FILTER (present), 0) / 3.6e9 AS total_hours
FROM states
GROUP BY run, cutoff
