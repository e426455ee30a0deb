SELECT coalesce(borough, 'unknown') AS borough, isodow(pickup_date)::INT AS weekday,
       hour(pickup_datetime)::INT AS hour, count(*) AS trips,
       median(seconds / 60) AS median_minutes,
       median(3600 * trip_distance / nullif(seconds, 0))
           FILTER (seconds > 0 AND trip_distance > 0 AND isfinite(trip_distance)) AS median_mph
FROM reported LEFT JOIN taxi_zones ON location_id = pickup_location_id
GROUP BY ALL
