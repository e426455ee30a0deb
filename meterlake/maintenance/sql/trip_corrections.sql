WITH february AS (
    SELECT * EXCLUDE (cbd_fee, service_type, year, month, pickup_date, seconds,
                      trip_duration_minutes, is_valid_trip)
    FROM derived
    WHERE month = '02'
),
original AS (SELECT * EXCLUDE (is_reissue) FROM february WHERE NOT is_reissue),
reissue AS (SELECT * EXCLUDE (is_reissue) FROM february WHERE is_reissue),
changes AS (
    SELECT *, -1 AS sign FROM (FROM original EXCEPT ALL FROM reissue)
    UNION ALL
    SELECT *, 1 AS sign FROM (FROM reissue EXCEPT ALL FROM original)
)
SELECT VendorID, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       count(*) FILTER (sign < 0) AS withdrawn_rows, count(*) FILTER (sign > 0) AS added_rows,
       coalesce(sum(sign * total_amount), 0) AS total_change,
       CASE WHEN min(sign) < max(sign) THEN concat_ws(',',
           if(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
           if(count(DISTINCT [trip_distance]) > 1, 'trip_distance', NULL),
           if(count(DISTINCT [RatecodeID]) > 1, 'RatecodeID', NULL),
           if(count(DISTINCT [store_and_fwd_flag]) > 1, 'store_and_fwd_flag', NULL),
           if(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
           if(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
           if(count(DISTINCT [extra]) > 1, 'extra', NULL),
           if(count(DISTINCT [mta_tax]) > 1, 'mta_tax', NULL),
           if(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
           if(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
           if(count(DISTINCT [improvement_surcharge]) > 1, 'improvement_surcharge', NULL),
           if(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL),
           if(count(DISTINCT [congestion_surcharge]) > 1, 'congestion_surcharge', NULL),
           if(count(DISTINCT [airport_fee]) > 1, 'airport_fee', NULL)
       ) END AS changed_columns,
       CASE WHEN max(sign) < 0 THEN 'withdrawn'
            WHEN min(sign) > 0 THEN 'added'
            ELSE 'corrected' END AS change
FROM changes
GROUP BY ALL
