-- The ten highest hours-weighted feed rates of each engine type.
-- uses: booked_reports, mean_feed_rates, engine_types
WITH vessels AS (
    SELECT
        me_type,
        imono,
        sum(booked_us) / 3.6e9 AS hours,
        sum(rate * booked_us) / sum(booked_us) AS mean_feed_rate
    FROM booked_reports
    JOIN mean_feed_rates USING (imono, reporttime)
    JOIN engine_types USING (imono)
    WHERE me_type IS NOT NULL
    GROUP BY ALL
    HAVING sum(booked_us) > 0
)
SELECT
    me_type,
    row_number() OVER (PARTITION BY me_type ORDER BY round(mean_feed_rate, 9) DESC, imono)::INTEGER
        AS rank_no,
    imono,
    hours,
    mean_feed_rate,
    median(mean_feed_rate) OVER (PARTITION BY me_type) AS peer_median
FROM vessels
QUALIFY rank_no <= 10
