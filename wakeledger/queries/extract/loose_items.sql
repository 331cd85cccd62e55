-- The code table with each code stripped of ASCII case and trailing spaces.
SELECT
    itemno,
    translate(rtrim(itemvalue, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS loose,
    title
FROM item_master
