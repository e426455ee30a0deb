SELECT month, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       trip_distance, fare_amount, seconds,
       trip_distance = 0 AND fare_amount >= 100 AS zero_miles_high_fare,
       36 * trip_distance > seconds AS too_fast,
       seconds > 43200 AS too_long
FROM silver
WHERE is_valid_trip AND (zero_miles_high_fare OR too_fast OR too_long)
