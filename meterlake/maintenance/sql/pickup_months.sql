SELECT pickup_month, count(*) AS row_count, count(*) FILTER (is_valid_trip) AS valid_rows,
       count(*) FILTER (pickup_month <> '2023-' || month) AS moved_rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (SELECT *, CASE WHEN pickup_date IS NULL THEN 'unknown'
                     WHEN year(pickup_date) <> 2023 THEN 'other_year'
                     ELSE strftime(pickup_date, '%Y-%m') END AS pickup_month
      FROM silver)
GROUP BY pickup_month
