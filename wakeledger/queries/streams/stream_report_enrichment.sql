-- Each report with every combination of its engine and feed-rate readings.
-- uses: wanted_reports
SELECT eventid, imono, reporttime, spantype, aveoutput, qa AS feed_rate
FROM wanted_reports JOIN engine_info USING (eventid) JOIN feed_rate USING (imono, reporttime)
