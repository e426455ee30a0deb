-- Marks every paid record by itself, and lets it count towards each step that it belongs to.
WITH paid AS (
    SELECT *,
           row_number() OVER (PARTITION BY VendorID, pickup_datetime, dropoff_datetime,
                              pickup_location_id, dropoff_location_id, total_amount) = 1 AS first,
           EXISTS (SELECT * FROM silver reversal
                   WHERE reversal.VendorID IS NOT DISTINCT FROM trip.VendorID
                     AND reversal.pickup_datetime = trip.pickup_datetime
                     AND reversal.dropoff_datetime = trip.dropoff_datetime
                     AND reversal.pickup_location_id = trip.pickup_location_id
                     AND reversal.dropoff_location_id = trip.dropoff_location_id
                     AND reversal.total_amount = -trip.total_amount
                     AND reversal.total_amount < 0) AS reversed
    FROM rule_outcomes trip
    WHERE year(pickup_date) = 2023
      AND (is_valid_trip OR (failed = ['passengers_non_negative'] AND passenger_count IS NULL))
),
steps AS (
    SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, total_amount, unnest([
        {position: 1, step: 'published', weight: is_valid_trip::INT},
        {position: 2, step: 'no_passenger_count', weight: (NOT is_valid_trip)::INT},
        {position: 3, step: 'repeated', weight: -(NOT first)::INT},
        {position: 4, step: 'refunded', weight: -(first AND reversed)::INT},
        {position: 5, step: 'settled', weight: (first AND NOT reversed)::INT}
    ], recursive := true)
    FROM paid
)
SELECT pickup_month, position, step, sum(weight)::BIGINT AS trips,
       coalesce(sum(weight * total_amount) FILTER (weight <> 0), 0) AS revenue
FROM steps
GROUP BY ALL
