SELECT location_id, borough, zone_name, hour,
       coalesce(started, 0) AS pickups, coalesce(ended, 0) AS dropoffs,
       dropoffs - pickups AS spare_cabs
FROM (SELECT pickup_location_id::BIGINT AS location_id, hour(pickup_datetime)::INT AS hour,
             count(*) AS started
      FROM reported GROUP BY ALL)
FULL JOIN (SELECT dropoff_location_id::BIGINT AS location_id, hour(dropoff_datetime)::INT AS hour,
                  count(*) AS ended
           FROM reported GROUP BY ALL) USING (location_id, hour)
LEFT JOIN taxi_zones USING (location_id)
