SELECT pickup_date, pickup_location_id::BIGINT AS pickup_location_id, borough, zone_name,
       count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare,
       100 * total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY pickup_date), 0)
           AS revenue_share_pct
FROM reported LEFT JOIN taxi_zones ON location_id = pickup_location_id
GROUP BY pickup_date, pickup_location_id, borough, zone_name
