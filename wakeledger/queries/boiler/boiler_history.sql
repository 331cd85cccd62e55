-- The valid boiler rows of spans spent propelling.
-- uses: consumption_clean
SELECT * FROM consumption_clean WHERE span_name = 'Propelling' AND machine_id = 6
