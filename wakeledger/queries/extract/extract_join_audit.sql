-- For each lookup, how many of its probes match no row or several.
-- uses: wanted_reports, vessel_codes
WITH probed AS (
    SELECT
        'engine_info' AS lookup_name,
        (SELECT count(*) FROM engine_info e WHERE e.eventid = r.eventid) AS matches
    FROM wanted_reports r
    UNION ALL
    SELECT
        'feed_rate',
        (SELECT count(*) FROM feed_rate f WHERE f.imono = r.imono AND f.reporttime = r.reporttime)
    FROM wanted_reports r
    UNION ALL
    SELECT 'vessel_info', (SELECT count(*) FROM vessel_info v WHERE v.imono = r.imono)
    FROM wanted_reports r
    UNION ALL
    SELECT
        c.itemno,
        (SELECT count(*) FROM item_master i WHERE i.itemno = c.itemno AND i.itemvalue = c.code)
    FROM wanted_reports JOIN vessel_codes c USING (imono)
),
lookups AS (
    SELECT unnest([
        'engine_info', 'feed_rate', 'vessel_info',
        'VESSEL_TYPE', 'CHARTERER', 'SHIPYARD', 'SHIP_MANAGEMENT_COMPANY', 'ME_MAKER', 'OWNERSHIP'
    ]) AS lookup_name
)
SELECT
    lookup_name,
    count(matches) AS probes,
    count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches > 1) AS multiplied,
    coalesce(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS extra_rows
FROM lookups LEFT JOIN probed USING (lookup_name)
GROUP BY lookup_name
