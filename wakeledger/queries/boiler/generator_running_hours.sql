-- The events and hours of each of a vessel's six generators.
-- uses: measured_lines
WITH flags AS (
    SELECT
        imono, event_id, span, propelling,
        unnest([1, 2, 3, 4, 5, 6]) AS generator_no,
        unnest([is_dg1_used, is_dg2_used, is_dg3_used, is_dg4_used, is_dg5_used, is_dg6_used])
            AS flag
    FROM measured_lines WHERE imono IS NOT NULL AND event_id IS NOT NULL AND span IS NOT NULL
),
by_event AS (
    SELECT
        imono, event_id, generator_no,
        max(span) AS span,
        bool_or(propelling) AS propelling,
        bool_or(flag > 0) AS ran
    FROM flags GROUP BY ALL
)
SELECT
    imono,
    generator_no,
    count(*) FILTER (ran) AS events,
    sum(if(ran, span, 0)) AS running_hours,
    sum(if(ran AND propelling, span, 0)) AS propelling_hours,
    running_hours / nullif(sum(running_hours) OVER (PARTITION BY imono), 0) AS share
FROM by_event
GROUP BY imono, generator_no
