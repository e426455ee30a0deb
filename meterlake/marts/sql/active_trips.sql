SELECT instant, count(pickup_datetime) AS active_trips
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-04-01', INTERVAL 5 MINUTE) marks(instant)
LEFT JOIN (SELECT * FROM silver WHERE is_valid_trip)
       ON pickup_datetime <= instant AND instant < dropoff_datetime
GROUP BY instant
