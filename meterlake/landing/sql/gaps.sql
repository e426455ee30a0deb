WITH expected AS (
    SELECT folder, service_type,
           unnest(generate_series((min(period) || '-01')::DATE, DATE '2023-03-01',
                                  INTERVAL 1 MONTH)) AS first_day
    FROM monthly
    GROUP BY folder, service_type
),
missing AS (
    SELECT *, 12 * year(first_day) + month(first_day)
              - row_number() OVER (PARTITION BY folder, service_type ORDER BY first_day) AS run
    FROM (SELECT *, strftime(first_day, '%Y-%m') AS period FROM expected)
    ANTI JOIN (SELECT * FROM monthly WHERE size_bytes > 1000) USING (folder, service_type, period)
)
SELECT folder, service_type, min(period) AS first_month, max(period) AS last_month,
       count(*)::INT AS months
FROM missing
GROUP BY folder, service_type, run
