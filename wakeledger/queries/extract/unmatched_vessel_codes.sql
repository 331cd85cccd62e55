-- The codes without an exact match, with the vessels and reports that carry them.
-- uses: wanted_reports, vessel_codes, loose_items
SELECT
    c.itemno,
    c.code,
    count(DISTINCT c.imono) AS vessels,
    count(DISTINCT r.eventid) AS reports,
    EXISTS (
        SELECT 1 FROM loose_items i
        WHERE i.itemno = c.itemno AND i.loose = translate(
            rtrim(c.code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )
    ) AS loose_match
FROM vessel_codes c LEFT JOIN wanted_reports r ON r.imono = c.imono
WHERE c.code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM item_master i WHERE i.itemno = c.itemno AND i.itemvalue = c.code)
GROUP BY c.itemno, c.code
