-- The latest run's voyages that have gone more than three days without a consumption row.
WITH listed AS (
    SELECT
        voyage_id,
        min(batch_date) AS first_listed,
        max(batch_date) AS last_listed,
        (SELECT max(c.batch_date) FROM consumption c WHERE c.voyage_id = v.voyage_id) AS last_heard
    FROM active_voyages v
    WHERE voyage_id IS NOT NULL
    GROUP BY voyage_id
)
SELECT
    voyage_id,
    first_listed,
    last_heard,
    (last_listed - coalesce(last_heard, first_listed))::INTEGER AS silent_days
FROM listed
WHERE last_listed = (SELECT max(batch_date) FROM active_voyages) AND silent_days > 3
