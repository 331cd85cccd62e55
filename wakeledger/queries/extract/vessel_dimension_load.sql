-- The register with the smallest title of each loosely matching code.
-- uses: loose_items
WITH v AS (
    SELECT
        imono, vesselname, deldate, metype,
        translate(
            rtrim(COLUMNS('typeofvessel|charterer|shipyard|shipmanagement|mename|ownership'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        )
    FROM vessel_info
)
SELECT
    imono,
    vesselname,
    (SELECT min(title) FROM loose_items WHERE itemno = 'VESSEL_TYPE' AND loose = v.typeofvessel)
        AS vessel_kind,
    (SELECT min(title) FROM loose_items WHERE itemno = 'SHIPYARD' AND loose = v.shipyard)
        AS shipyard,
    (SELECT min(title) FROM loose_items WHERE itemno = 'OWNERSHIP' AND loose = v.ownership)
        AS ownership,
    (SELECT min(title) FROM loose_items WHERE itemno = 'CHARTERER' AND loose = v.charterer)
        AS charterer,
    deldate AS delivery_date,
    (
        SELECT min(title) FROM loose_items
        WHERE itemno = 'SHIP_MANAGEMENT_COMPANY' AND loose = v.shipmanagement
    ) AS ship_management,
    (SELECT min(title) FROM loose_items WHERE itemno = 'ME_MAKER' AND loose = v.mename) AS me_name,
    metype AS me_type
FROM v
