SELECT month, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       passenger_count, trip_distance, fare_amount, total_amount,
       array_to_string(failed, ',') AS failed_rules
FROM rule_outcomes
WHERE len(failed) > 0
