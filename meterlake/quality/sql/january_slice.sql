-- The January file's bronze rows, without the lineage that differs from load to load.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
       service_type, year, month
FROM bronze
WHERE month = '01'
