-- Common table expressions: the trip files taken through the layers, in plain SQL.
delivered AS (
    SELECT *, 'yellow' AS service_type, '01' AS month, false AS is_reissue
    FROM yellow_tripdata_2023_01
    UNION ALL BY NAME
    SELECT *, 'yellow' AS service_type, '02' AS month, false AS is_reissue
    FROM yellow_tripdata_2023_02
    UNION ALL BY NAME
    SELECT *, 'yellow' AS service_type, '03' AS month, false AS is_reissue
    FROM yellow_tripdata_2023_03
    UNION ALL BY NAME
    SELECT *, 'yellow' AS service_type, '02' AS month, true AS is_reissue
    FROM yellow_reissue_2023_02
    UNION ALL BY NAME
    SELECT *, 'green' AS service_type, '01' AS month, false AS is_reissue,
           lpep_pickup_datetime AS tpep_pickup_datetime,
           lpep_dropoff_datetime AS tpep_dropoff_datetime
    FROM green_tripdata_2023_01
),
widened AS (
    SELECT VendorID::DOUBLE AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           passenger_count::DOUBLE AS passenger_count, trip_distance,
           RatecodeID::DOUBLE AS RatecodeID, store_and_fwd_flag,
           PULocationID::DOUBLE AS PULocationID, DOLocationID::DOUBLE AS DOLocationID,
           payment_type::DOUBLE AS payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge::DOUBLE AS improvement_surcharge, total_amount,
           congestion_surcharge, airport_fee, cbd_fee::DOUBLE AS cbd_fee,
           service_type, '2023' AS year, month, is_reissue
    FROM delivered
),
bronze AS (
    SELECT * EXCLUDE (is_reissue) FROM widened WHERE service_type = 'yellow' AND NOT is_reissue
),
derived AS (
    SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime,
                     tpep_dropoff_datetime AS dropoff_datetime,
                     PULocationID AS pickup_location_id,
                     DOLocationID AS dropoff_location_id),
           tpep_pickup_datetime::DATE AS pickup_date,
           date_diff('second', date_trunc('second', tpep_pickup_datetime),
                               date_trunc('second', tpep_dropoff_datetime)) AS seconds,
           round(seconds / 60, 2) AS trip_duration_minutes,
           coalesce(tpep_dropoff_datetime > tpep_pickup_datetime
                    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                    AND trip_distance >= 0 AND fare_amount >= 0
                    AND total_amount >= 0 AND passenger_count >= 0, false) AS is_valid_trip
    FROM widened
),
silver AS (
    SELECT * EXCLUDE (is_reissue) FROM derived WHERE service_type = 'yellow' AND NOT is_reissue
),
reissued_silver AS (
    SELECT * EXCLUDE (is_reissue)
    FROM derived
    WHERE service_type = 'yellow' AND is_reissue = (month = '02')
),
reported AS (
    SELECT * FROM silver WHERE is_valid_trip AND year(pickup_date) = 2023
),
rule_outcomes AS (
    SELECT *, [
        {rule: 'pickup_present', met: pickup_datetime IS NOT NULL},
        {rule: 'dropoff_present', met: dropoff_datetime IS NOT NULL},
        {rule: 'dropoff_after_pickup', met: dropoff_datetime > pickup_datetime},
        {rule: 'distance_non_negative', met: trip_distance >= 0},
        {rule: 'fare_non_negative', met: fare_amount >= 0},
        {rule: 'total_non_negative', met: total_amount >= 0},
        {rule: 'passengers_non_negative', met: passenger_count >= 0},
        {rule: 'pickup_location_present', met: pickup_location_id IS NOT NULL},
        {rule: 'dropoff_location_present', met: dropoff_location_id IS NOT NULL}
    ] AS outcomes,
    [outcome.rule FOR outcome IN outcomes IF outcome.met IS NOT TRUE] AS failed
    FROM silver
),
-- Every figure of the daily mart is a sum or a mean, worked out here in whole billionths.
mart_terms AS (
    SELECT edition, pickup_date, unnest([
        {figure: 'total_trips', term: 1},
        {figure: 'total_revenue', term: total_amount},
        {figure: 'avg_fare', term: fare_amount},
        {figure: 'avg_tip', term: tip_amount},
        {figure: 'avg_distance', term: trip_distance},
        {figure: 'avg_minutes', term: trip_duration_minutes},
        {figure: 'card', term: if(payment_type = 1, 100, 0)},
        {figure: 'cash', term: if(payment_type = 2, 100, 0)}
    ], recursive := true)
    FROM (SELECT 'yellow' AS edition, * FROM silver
          UNION ALL BY NAME SELECT 'reissued' AS edition, * FROM reissued_silver
          UNION ALL BY NAME SELECT 'green' AS edition, * FROM derived WHERE service_type = 'green')
    WHERE is_valid_trip
),
mart_figures AS (
    SELECT edition, pickup_date, figure,
           10000000::HUGEINT * if(figure LIKE 'total%', 1, count(term)) AS divisor,
           sum((TRY_CAST(term AS DECIMAL(27, 9)) * 1000000000)::HUGEINT) AS billionths,
           coalesce(sum(term) FILTER (NOT isfinite(term)),
                    sign(billionths) * ((2 * abs(billionths) + divisor) // (2 * divisor)) / 100
           ) AS rounded
    FROM mart_terms
    WHERE term IS NOT NULL
    GROUP BY edition, pickup_date, figure
),
daily_marts AS (
    SELECT edition, pickup_date,
           max(rounded) FILTER (figure = 'total_trips')::BIGINT AS total_trips,
           max(rounded) FILTER (figure = 'total_revenue') AS total_revenue,
           max(rounded) FILTER (figure = 'avg_fare') AS avg_fare,
           max(rounded) FILTER (figure = 'avg_tip') AS avg_tip,
           max(rounded) FILTER (figure = 'avg_distance') AS avg_trip_distance,
           max(rounded) FILTER (figure = 'avg_minutes') AS avg_trip_duration_minutes,
           max(rounded) FILTER (figure = 'card') AS card_payment_share_pct,
           max(rounded) FILTER (figure = 'cash') AS cash_payment_share_pct
    FROM mart_figures
    GROUP BY edition, pickup_date
),
published_mart AS (
    SELECT * EXCLUDE (edition)
    FROM daily_marts
    WHERE edition = 'yellow' AND year(pickup_date) = 2023
)
