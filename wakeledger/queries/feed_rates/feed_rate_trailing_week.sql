-- Each vessel-day's distinct readings against those of two trailing weeks.
WITH readings AS (
    SELECT DISTINCT imono, reporttime, reporttime::DATE AS reading_date, qa FROM feed_rate
    WHERE imono IS NOT NULL AND reporttime IS NOT NULL AND isfinite(qa)
)
SELECT DISTINCT ON (imono, reading_date)
    imono,
    reading_date,
    count(*) OVER same_day AS readings,
    avg(qa) OVER same_day AS day_mean,
    count(*) OVER this_week AS week_readings,
    avg(qa) OVER this_week AS week_mean,
    avg(qa) OVER week_before AS previous_week_mean
FROM readings
WINDOW
    same_day AS (PARTITION BY imono, reading_date),
    this_week AS (PARTITION BY imono ORDER BY reading_date RANGE INTERVAL 6 DAY PRECEDING),
    week_before AS (
        PARTITION BY imono ORDER BY reading_date
        RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
    )
