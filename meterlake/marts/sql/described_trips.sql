SELECT month, pickup_datetime, isodow(pickup_date)::INTEGER AS weekday,
       pickup_location_id::BIGINT AS pickup_location_id,
       coalesce(origin.borough, 'unknown') AS pickup_borough,
       dropoff_location_id::BIGINT AS dropoff_location_id,
       coalesce(destination.borough, 'unknown') AS dropoff_borough,
       CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' ELSE 'other' END AS method,
       total_amount
FROM reported
LEFT JOIN taxi_zones origin ON origin.location_id = pickup_location_id
LEFT JOIN taxi_zones destination ON destination.location_id = dropoff_location_id
