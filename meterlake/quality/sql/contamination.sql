SELECT month, coalesce(strftime(pickup_date, '%Y-%m'), 'unknown') AS pickup_month,
       CASE sign(date_diff('month', ('2023-' || month || '-01')::DATE, min(pickup_date)))
            WHEN -1 THEN 'before' WHEN 0 THEN 'inside' WHEN 1 THEN 'after' ELSE 'unknown'
       END AS placement,
       count(*) AS row_count, count(*) FILTER (is_valid_trip) AS valid_rows,
       coalesce(sum(total_amount) FILTER (is_valid_trip), 0) AS valid_revenue,
       pickup_month LIKE '2023-%' AS in_reporting_year
FROM silver
GROUP BY month, pickup_month
