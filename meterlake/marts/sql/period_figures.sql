SELECT grain, date_trunc(grain, pickup_date)::DATE AS period_start, count(*) AS total_trips,
       count(DISTINCT pickup_date) AS active_days, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       avg(trip_distance) AS avg_trip_distance,
       100 * count(*) FILTER (payment_type = 1) / count(*) AS card_payment_share_pct
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM reported)
GROUP BY ALL
