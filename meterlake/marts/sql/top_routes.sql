WITH routes AS (
    SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, coalesce(borough, 'unknown') AS borough,
           pickup_location_id::BIGINT AS pickup_location_id,
           dropoff_location_id::BIGINT AS dropoff_location_id,
           count(*) AS trips, sum(total_amount) AS revenue
    FROM reported LEFT JOIN taxi_zones ON location_id = pickup_location_id
    GROUP BY ALL
)
SELECT pickup_month, borough,
       row_number() OVER (PARTITION BY pickup_month, borough
                          ORDER BY trips DESC, pickup_location_id, dropoff_location_id)::INT
           AS position,
       pickup_location_id, dropoff_location_id, trips, revenue
FROM routes
QUALIFY position <= 10
