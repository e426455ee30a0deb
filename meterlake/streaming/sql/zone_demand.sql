SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(earlier) AS window_start,
       pickup_location_id::BIGINT AS pickup_location_id, count(*) AS trips,
       sum(total_amount) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM reported)
GROUP BY ALL
