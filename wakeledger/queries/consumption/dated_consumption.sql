-- The raw consumption rows with event_date read as a date, or null.
SELECT
    *,
    CASE
        WHEN regexp_full_match(event_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(event_date, '%d-%m-%Y')::DATE
        WHEN regexp_full_match(event_date, '\d{4}-\d\d?-\d\d?')
            THEN try_strptime(event_date, '%Y-%m-%d')::DATE
    END AS event_day
FROM consumption
