WITH calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM reported
),
days AS (
    SELECT pickup_date, count(is_valid_trip) AS total_trips,
           coalesce(sum(total_amount), 0) AS revenue
    FROM calendar LEFT JOIN reported USING (pickup_date)
    GROUP BY pickup_date
)
SELECT *,
       CASE WHEN row_number() OVER (ORDER BY pickup_date) > 6
            THEN avg(revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) END AS revenue_7d_mean,
       sum(revenue) OVER (ORDER BY pickup_date) AS running_revenue,
       revenue / nullif(lag(revenue, 7) OVER (ORDER BY pickup_date), 0) AS week_ratio
FROM days
