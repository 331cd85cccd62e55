-- The mean finite reading of each vessel at each time.
SELECT imono, reporttime, avg(qa) AS rate FROM feed_rate WHERE isfinite(qa) GROUP BY ALL
