-- Numbers equal trips and equal reversals, and lets the n-th reversal cancel the n-th trip.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY VendorID, pickup_datetime, dropoff_datetime,
                                 pickup_location_id, dropoff_location_id, total_amount) AS copy
    FROM silver
    WHERE total_amount < 0 OR (is_valid_trip AND year(pickup_date) = 2023)
)
SELECT trip.pickup_date, count(*) AS gross_trips, count(reversal.copy) AS cancelled_trips,
       sum(trip.total_amount) AS gross_revenue,
       coalesce(sum(trip.total_amount) FILTER (reversal.copy IS NULL), 0) AS net_revenue
FROM (SELECT * FROM numbered WHERE is_valid_trip) trip
LEFT JOIN (SELECT * FROM numbered WHERE NOT is_valid_trip) reversal
       ON reversal.VendorID IS NOT DISTINCT FROM trip.VendorID
      AND reversal.pickup_datetime = trip.pickup_datetime
      AND reversal.dropoff_datetime = trip.dropoff_datetime
      AND reversal.pickup_location_id = trip.pickup_location_id
      AND reversal.dropoff_location_id = trip.dropoff_location_id
      AND reversal.total_amount = -trip.total_amount
      AND reversal.copy = trip.copy
GROUP BY trip.pickup_date
