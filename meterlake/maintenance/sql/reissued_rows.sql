SELECT month, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       RatecodeID, tip_amount, total_amount, is_valid_trip
FROM reissued_silver
