WITH findings AS (
    SELECT file_path, list(lower(name)) AS names, count(DISTINCT lower(name)) < count(*) AS repeats,
           bool_or(lower(name) IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime')
                   AND dtype NOT IN ('timestamp', 'timestamp_ntz')) AS mistyped
    FROM entries
    GROUP BY file_path
),
inspected AS (
    SELECT *, [required FOR required IN [
                   'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'PULocationID', 'DOLocationID',
                   'passenger_count', 'trip_distance', 'fare_amount', 'total_amount', 'tip_amount',
                   'payment_type'
               ] IF NOT list_contains(coalesce(names, []), lower(required))] AS missing
    FROM listed LEFT JOIN findings USING (file_path)
    WHERE file_name GLOB 'yellow_tripdata_*.parquet'
)
SELECT file_path,
       CASE WHEN size_bytes <= 1000 THEN 'too_small'
            WHEN file_schema IS NULL THEN 'unreadable'
            WHEN repeats THEN 'duplicate_column'
            WHEN len(missing) > 0 THEN 'missing_column'
            WHEN mistyped THEN 'wrong_type'
            ELSE 'ok' END AS verdict,
       if(file_schema IS NULL, NULL, coalesce(array_to_string(missing, ','), '')) AS missing_columns
FROM inspected
