SELECT month, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       total_amount, pickup_date, trip_duration_minutes, is_valid_trip
FROM silver
