-- The opening history typed, with its durations in hours.
-- uses: opening_rows
SELECT * EXCLUDE (booked_us), booked_us / 3.6e9 AS hours FROM opening_rows
