SELECT VendorID, min(month) AS month, pickup_datetime, dropoff_datetime, pickup_location_id,
       dropoff_location_id, total_amount, count(*) AS copies
FROM silver
GROUP BY ALL
