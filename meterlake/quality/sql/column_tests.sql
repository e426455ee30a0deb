WITH outcomes AS (
    SELECT count(*) AS rows_tested, unnest([
        ('not_null', 'pickup_datetime', count(*) - count(pickup_datetime)),
        ('not_null', 'dropoff_datetime', count(*) - count(dropoff_datetime)),
        ('not_null', 'pickup_location_id', count(*) - count(pickup_location_id)),
        ('not_null', 'dropoff_location_id', count(*) - count(dropoff_location_id)),
        ('not_null', 'passenger_count', count(*) - count(passenger_count)),
        ('accepted_values', 'payment_type', count(*) FILTER (payment_type NOT IN (1, 2, 3, 4))),
        ('accepted_values', 'store_and_fwd_flag',
         count(*) FILTER (store_and_fwd_flag NOT IN ('Y', 'N'))),
        ('relationships', 'pickup_location_id', count(pickup_location_id) - count(a.location_id)),
        ('relationships', 'dropoff_location_id', count(dropoff_location_id) - count(b.location_id))
    ]) AS outcome
    FROM silver
    LEFT JOIN taxi_zones a ON a.location_id = pickup_location_id
    LEFT JOIN taxi_zones b ON b.location_id = dropoff_location_id
)
SELECT outcome[1] AS test_name, outcome[2] AS column_name, rows_tested, outcome[3] AS failures,
       outcome[3] = 0 AS passed
FROM outcomes
