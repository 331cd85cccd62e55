-- The winning version of each line, and the batches that delivered it.
WITH lines AS (
    SELECT
        event_id, machine_id, oil_name, imono, batch_date,
        if(isnan(oil_consumption_rate), NULL, oil_consumption_rate) AS rate
    FROM consumption WHERE event_id IS NOT NULL AND machine_id IS NOT NULL
)
SELECT
    event_id, machine_id, oil_name, imono,
    rate AS oil_consumption_rate,
    min(batch_date) OVER same_line AS first_batch,
    batch_date AS last_batch,
    count(DISTINCT batch_date) OVER same_line AS deliveries
FROM lines
WINDOW same_line AS (PARTITION BY event_id, machine_id, oil_name)
QUALIFY row_number() OVER (
    same_line ORDER BY batch_date DESC, rate DESC NULLS LAST, imono DESC NULLS LAST
) = 1
