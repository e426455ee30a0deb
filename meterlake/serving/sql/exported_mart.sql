SELECT pickup_date, total_trips,
       CASE WHEN isfinite(total_revenue) THEN total_revenue END AS total_revenue,
       CASE WHEN isfinite(avg_fare) THEN avg_fare END AS avg_fare,
       CASE WHEN isfinite(avg_tip) THEN avg_tip END AS avg_tip,
       CASE WHEN isfinite(avg_trip_distance) THEN avg_trip_distance END AS avg_trip_distance,
       CASE WHEN isfinite(avg_trip_duration_minutes) THEN avg_trip_duration_minutes END
           AS avg_trip_duration_minutes,
       CASE WHEN isfinite(card_payment_share_pct) THEN card_payment_share_pct END
           AS card_payment_share_pct,
       CASE WHEN isfinite(cash_payment_share_pct) THEN cash_payment_share_pct END
           AS cash_payment_share_pct
FROM published_mart
