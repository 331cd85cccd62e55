-- Runs of consecutive propelling events with at least two generators.
-- uses: measured_lines
WITH by_event AS (
    SELECT
        imono,
        event_id,
        min(event_datetime) AS event_time,
        max(dg_using) AS generators,
        max(dg_using) >= 2 AND bool_or(propelling) AS qualifies
    FROM measured_lines
    WHERE imono IS NOT NULL AND event_id IS NOT NULL AND event_datetime IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT
        *,
        count(*) FILTER (NOT qualifies) OVER (PARTITION BY imono ORDER BY event_time, event_id)
            AS breaks
    FROM by_event
)
SELECT
    imono,
    row_number() OVER (PARTITION BY imono ORDER BY breaks) AS episode_no,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    count(*) AS events,
    max(generators) AS max_generators
FROM marked WHERE qualifies
GROUP BY imono, breaks
