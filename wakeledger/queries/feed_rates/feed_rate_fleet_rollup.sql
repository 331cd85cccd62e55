-- The unbounded extract by ownership, vessel kind and manager, with subtotals.
-- uses: enriched_reports
SELECT
    (3 - grouping(ownership) - grouping(vessel_kind) - grouping(ship_management))::INTEGER AS depth,
    ownership,
    vessel_kind,
    ship_management,
    count(*) AS row_count,
    count(DISTINCT eventid) AS reports,
    count(DISTINCT imono) AS vessels,
    avg(feed_rate) FILTER (isfinite(feed_rate)) AS mean_feed_rate,
    avg(aveoutput) FILTER (isfinite(aveoutput)) AS mean_output
FROM enriched_reports
GROUP BY ROLLUP (ownership, vessel_kind, ship_management)
HAVING count(*) > 0
