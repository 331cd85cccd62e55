-- The size and the cutoff of each increment.
-- uses: increment_rows
SELECT batch_date, count(*) AS row_count, count(imono) AS vessel_rows, cutoff
FROM increment_rows
GROUP BY batch_date, cutoff
