-- The greatest finite engine reading of each report.
SELECT eventid, max(aveoutput) AS output FROM engine_info WHERE isfinite(aveoutput) GROUP BY eventid
