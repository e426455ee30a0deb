WITH days AS (
    SELECT range::DATE AS pickup_date, count(is_valid_trip) AS trips
    FROM range(DATE '2023-01-01', DATE '2023-04-01', INTERVAL 1 DAY)
    LEFT JOIN reported ON reported.pickup_date = range::DATE
    GROUP BY 1
),
compared AS (
    SELECT day.pickup_date, day.trips, median(other.trips) AS usual_trips
    FROM days day
    JOIN days other ON abs(other.pickup_date - day.pickup_date) IN (7, 14, 21)
    GROUP BY ALL
)
SELECT *, CASE WHEN abs(trips - usual_trips) > greatest(0.3 * usual_trips, 4 * sqrt(usual_trips))
               THEN if(trips > usual_trips, 'high', 'low') END AS alert
FROM compared
