-- The smallest engine type registered for each vessel.
SELECT imono, min(metype) AS me_type FROM vessel_info GROUP BY imono
