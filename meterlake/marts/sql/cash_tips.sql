WITH estimated AS (
    SELECT *, avg(tip_amount) FILTER (payment_type = 1)
                  OVER (PARTITION BY month(pickup_date), floor(least(fare_amount, 100) / 5))
                  AS card_tip,
           if(payment_type = 2, coalesce(card_tip, tip_amount), tip_amount) AS tip
    FROM reported
    WHERE isfinite(fare_amount) AND isfinite(tip_amount)
)
SELECT pickup_date, count(*) AS trips, count(*) FILTER (payment_type = 2) AS cash_trips,
       sum(tip - tip_amount) AS unrecorded_tips, avg(tip_amount) AS recorded_avg_tip,
       avg(tip) AS estimated_avg_tip
FROM estimated
GROUP BY pickup_date
