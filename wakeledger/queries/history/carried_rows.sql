-- The final rows, with what each books if it may follow the last row that its splice kept.
-- uses: spliced_rows
WITH seeds AS (
    SELECT added.batch_date, added.imono, kept.spantype AS carried_type
    FROM spliced_rows added
    JOIN spliced_rows kept
        ON kept.imono = added.imono
        AND (kept.batch_date >= added.batch_date) IS NOT TRUE
        AND (kept.removed_on <= added.batch_date) IS NOT TRUE
    WHERE added.is_first
    QUALIFY row_number() OVER (
        PARTITION BY added.batch_date, added.imono
        ORDER BY kept.reporttime DESC, kept.eventid DESC, kept.spantype DESC NULLS FIRST
    ) = 1
)
SELECT *, if(is_first AND carried_type = 3, coalesce(span_us, 0), booked_us) AS carried_us
FROM spliced_rows LEFT JOIN seeds USING (batch_date, imono)
WHERE removed_on IS NULL
