WITH late AS (
    SELECT year, month, (('2023-' || month || '-01')::DATE - pickup_date)::INT AS days_late,
           total_amount, 100 * cume_dist() OVER (PARTITION BY month ORDER BY days_late) AS covered
    FROM silver
    WHERE is_valid_trip AND days_late > 0
      AND ('2023-' || month || '-15')::DATE - pickup_date <= 120
)
SELECT year, month, days_late, count(*) AS trips, sum(total_amount) AS revenue,
       max(covered) AS covered_pct
FROM late
GROUP BY ALL
