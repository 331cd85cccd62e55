-- Each vessel number with the smallest one that a chain of shared vessel ids leads to.
WITH RECURSIVE links AS (
    SELECT DISTINCT imono, vessel_id FROM consumption
    WHERE imono <> 9999999 AND vessel_id IS NOT NULL
),
reachable AS (
    SELECT imono, imono AS reached FROM links
    UNION
    SELECT r.imono, onward.imono
    FROM reachable r JOIN links via ON via.imono = r.reached JOIN links onward USING (vessel_id)
),
members AS (SELECT imono, min(reached) AS group_imono FROM reachable GROUP BY imono)
SELECT DISTINCT
    imono,
    group_imono,
    count(DISTINCT imono) OVER (PARTITION BY group_imono) AS group_numbers,
    count(DISTINCT vessel_id) OVER (PARTITION BY group_imono) AS group_vessel_ids
FROM members JOIN links USING (imono)
