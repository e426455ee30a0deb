WITH lengths AS (
    SELECT pickup_location_id, dropoff_location_id,
           greatest(round_even(100 * trip_distance, 0), 1) AS hundredths,
           count(*) OVER route AS n, median(hundredths) OVER route AS usual
    FROM reported
    WHERE trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800
    WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id)
), gaps AS (
    SELECT *, CASE WHEN n >= 3
              THEN round_even(1000 * abs(ln(hundredths / usual)) * n / (n - 1), 0) END AS gap
    FROM lengths
), routes AS (
    SELECT pickup_location_id, dropoff_location_id, n, usual / 100 AS usual_miles,
           (n * median(gap) ^ 2 + 20 * (SELECT median(gap) FROM gaps) ^ 2) / (n + 20) AS pooled
    FROM gaps GROUP BY pickup_location_id, dropoff_location_id, n, usual
), compared AS (
    SELECT *, greatest(1.4826 * sqrt(pooled) / 1000, 0.05) * sqrt(1 + pi() / 2 / n) AS spread,
           CASE WHEN isfinite(trip_distance) AND n >= 3
           THEN trip_distance > usual_miles * exp(4 * spread) END AS is_detour
    FROM reported LEFT JOIN routes USING (pickup_location_id, dropoff_location_id)
)
SELECT VendorID::BIGINT AS vendor_id, pickup_datetime,
       pickup_location_id::BIGINT AS pickup_location_id,
       dropoff_location_id::BIGINT AS dropoff_location_id,
       CASE WHEN is_detour THEN 'detour' ELSE 'not_judged' END AS verdict,
       coalesce(n, 0) AS route_trips, usual_miles, trip_distance, fare_amount,
       CASE WHEN is_detour THEN fare_amount * (trip_distance - usual_miles) / trip_distance END
           AS excess_fare
FROM compared
WHERE coalesce(is_detour, true)
