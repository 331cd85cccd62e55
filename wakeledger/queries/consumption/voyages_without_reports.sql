-- The active voyages that their own run's delivery does not mention.
SELECT voyage_id, voyage_no, voyage_status, vessel_name, batch_date - 1 AS missing_date
FROM active_voyages ANTI JOIN consumption USING (batch_date, voyage_id)
