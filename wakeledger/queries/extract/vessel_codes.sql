-- Six rows per row of the register: each code with the list that it belongs to.
SELECT
    imono,
    unnest([
        'VESSEL_TYPE', 'CHARTERER', 'SHIPYARD', 'SHIP_MANAGEMENT_COMPANY', 'ME_MAKER', 'OWNERSHIP'
    ]) AS itemno,
    unnest([typeofvessel, charterer, shipyard, shipmanagement, mename, ownership]) AS code
FROM vessel_info
