WITH routes AS (
    SELECT strftime(pickup_date, '%Y-%m') AS pickup_month,
           pickup_location_id::BIGINT AS pickup_location_id,
           dropoff_location_id::BIGINT AS dropoff_location_id, count(*) AS trips_estimate
    FROM reported
    GROUP BY ALL
)
SELECT *, sum(trips_estimate) OVER (PARTITION BY pickup_month)::BIGINT AS month_trips
FROM routes
QUALIFY trips_estimate >= 0.002 * month_trips
