-- The noon reports of the five event types that the cylinder-oil jobs use.
SELECT * FROM noon_reports WHERE eventtype IN ('5', '6', '10', '13', '16')
