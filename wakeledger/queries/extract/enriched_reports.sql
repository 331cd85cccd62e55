-- Every wanted report once for each combination of its lookups' matches; empty text is null.
-- uses: wanted_reports
SELECT
    r.imono,
    nullif(v.vesselname, '') AS vesselname,
    nullif(kind.title, '') AS vessel_kind,
    nullif(yard.title, '') AS shipyard,
    nullif(tenure.title, '') AS ownership,
    nullif(client.title, '') AS charterer,
    v.deldate AS delivery_date,
    nullif(manager.title, '') AS ship_management,
    nullif(maker.title, '') AS me_name,
    nullif(v.metype, '') AS me_type,
    r.reporttime,
    r.spantime,
    r.spantype,
    r.eventid,
    e.aveoutput,
    f.qa AS feed_rate,
    r.entered_at
FROM wanted_reports r
LEFT JOIN engine_info e ON e.eventid = r.eventid
LEFT JOIN feed_rate f ON f.imono = r.imono AND f.reporttime = r.reporttime
LEFT JOIN vessel_info v ON v.imono = r.imono
LEFT JOIN item_master kind ON kind.itemno = 'VESSEL_TYPE' AND kind.itemvalue = v.typeofvessel
LEFT JOIN item_master yard ON yard.itemno = 'SHIPYARD' AND yard.itemvalue = v.shipyard
LEFT JOIN item_master tenure ON tenure.itemno = 'OWNERSHIP' AND tenure.itemvalue = v.ownership
LEFT JOIN item_master client ON client.itemno = 'CHARTERER' AND client.itemvalue = v.charterer
LEFT JOIN item_master manager
    ON manager.itemno = 'SHIP_MANAGEMENT_COMPANY' AND manager.itemvalue = v.shipmanagement
LEFT JOIN item_master maker ON maker.itemno = 'ME_MAKER' AND maker.itemvalue = v.mename
