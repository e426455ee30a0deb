SELECT pickup_date, count(*) AS all_trips, count(*) FILTER (is_valid_trip) AS valid_trips,
       avg(fare_amount) AS all_avg_fare, avg(fare_amount) FILTER (is_valid_trip) AS valid_avg_fare,
       CASE WHEN sum(seconds) FILTER (trip_distance IS NOT NULL) > 0
            THEN 3600 * sum(trip_distance) FILTER (seconds IS NOT NULL)
                 / sum(seconds) FILTER (trip_distance IS NOT NULL) END AS all_mph,
       CASE WHEN sum(seconds) FILTER (is_valid_trip) > 0
            THEN 3600 * sum(trip_distance) FILTER (is_valid_trip)
                 / sum(seconds) FILTER (is_valid_trip) END AS valid_mph
FROM silver
WHERE year(pickup_date) = 2023
GROUP BY pickup_date
