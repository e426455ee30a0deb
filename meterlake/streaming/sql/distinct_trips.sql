SELECT DISTINCT VendorID, pickup_datetime, dropoff_datetime, pickup_location_id,
       dropoff_location_id, total_amount
FROM silver
