-- The increments typed, with their spans in hours and their cutoffs.
-- uses: increment_rows
SELECT batch_date, eventid, imono, reporttime, spantype, span_us / 3.6e9 AS span_hours, cutoff
FROM increment_rows
