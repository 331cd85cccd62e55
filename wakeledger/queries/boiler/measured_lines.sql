-- The valid rows with their generator count, span in hours and whether they are boiler history.
-- uses: consumption_clean
SELECT
    *,
    oil_consumption_rate AS rate,
    is_dg1_used + is_dg2_used + is_dg3_used + is_dg4_used + is_dg5_used + is_dg6_used AS dg_using,
    CASE WHEN regexp_full_match(span_time3, '\d\d:[0-5]\d')
        THEN span_time3[1:2]::INTEGER + span_time3[4:5]::INTEGER / 60
    END AS span,
    span_name IS NOT DISTINCT FROM 'Propelling' AS propelling,
    propelling AND machine_id = 6 AS is_boiler
FROM consumption_clean
