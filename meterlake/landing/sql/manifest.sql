SELECT file_path, file_name, size_bytes,
       file_name GLOB 'yellow_tripdata_2023-*.parquet' AS selected,
       size_bytes > 1000 AS large_enough,
       regexp_extract(file_path, '_([0-9]{4})-([0-9]{2})\.parquet', 1) AS year,
       regexp_extract(file_path, '_([0-9]{4})-([0-9]{2})\.parquet', 2) AS month
FROM listed
