SELECT VendorID::BIGINT AS vendor_id, pickup_datetime, dropoff_datetime,
       pickup_location_id::BIGINT AS pickup_location_id,
       dropoff_location_id::BIGINT AS dropoff_location_id,
       count(*) AS row_count, count(DISTINCT month) AS file_count,
       count(DISTINCT total_amount) AS distinct_totals
FROM silver
WHERE VendorID IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
