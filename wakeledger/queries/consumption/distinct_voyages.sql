-- The combinations of voyage and vessel in the feed.
SELECT DISTINCT voyage_id, voyage_no, vessel_id, vessel_name FROM consumption
