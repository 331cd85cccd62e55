-- Sequences of consecutive runs that list a vessel with the same name and division.
WITH runs AS (
    SELECT
        batch_date,
        row_number() OVER (ORDER BY batch_date) AS run_no,
        lead(batch_date) OVER (ORDER BY batch_date) AS next_run
    FROM (SELECT DISTINCT batch_date FROM roster)
),
states AS (
    SELECT * FROM roster JOIN runs USING (batch_date)
    WHERE imono IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imono, batch_date ORDER BY vessel_name, division) = 1
),
stretches AS (
    SELECT
        *,
        run_no - row_number() OVER (PARTITION BY imono, vessel_name, division ORDER BY run_no)
            AS stretch
    FROM states
)
SELECT
    imono,
    (row_number() OVER (PARTITION BY imono ORDER BY min(batch_date)))::INTEGER AS version_no,
    vessel_name,
    division,
    min(batch_date) AS valid_from,
    last(next_run ORDER BY batch_date) AS valid_to
FROM stretches
GROUP BY imono, vessel_name, division, stretch
