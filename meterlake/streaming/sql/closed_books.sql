SELECT pickup_date,
       count(*) FILTER (NOT late) AS on_time_trips,
       count(*) FILTER (late) AS late_trips,
       coalesce(sum(total_amount) FILTER (NOT late), 0) AS on_time_revenue,
       coalesce(sum(total_amount) FILTER (late), 0) AS late_revenue
FROM (SELECT *, ('2023-' || month || '-01')::DATE - pickup_date > 3 AS late FROM silver)
WHERE is_valid_trip
GROUP BY pickup_date
