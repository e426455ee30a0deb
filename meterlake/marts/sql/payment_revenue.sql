SELECT pickup_date,
       CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' ELSE 'other' END AS method,
       count(*) AS trips,
       count(*) FILTER (isfinite(tip_amount) AND tip_amount > 0) AS tipped_trips,
       sum(total_amount) AS revenue,
       100 * sum(tip_amount) / nullif(sum(fare_amount) FILTER (tip_amount IS NOT NULL), 0)
           AS tip_pct
FROM reported
GROUP BY ALL
