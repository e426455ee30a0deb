SELECT 'yellow_tripdata_2023_01' AS table_name, count(*) AS row_count,
       (SELECT count(*)::INT FROM (DESCRIBE yellow_tripdata_2023_01)) AS column_count
FROM yellow_tripdata_2023_01
UNION ALL
SELECT 'yellow_tripdata_2023_02', count(*),
       (SELECT count(*)::INT FROM (DESCRIBE yellow_tripdata_2023_02))
FROM yellow_tripdata_2023_02
UNION ALL
SELECT 'yellow_tripdata_2023_03', count(*),
       (SELECT count(*)::INT FROM (DESCRIBE yellow_tripdata_2023_03))
FROM yellow_tripdata_2023_03
UNION ALL
SELECT 'yellow_reissue_2023_02', count(*),
       (SELECT count(*)::INT FROM (DESCRIBE yellow_reissue_2023_02))
FROM yellow_reissue_2023_02
UNION ALL
SELECT 'green_tripdata_2023_01', count(*),
       (SELECT count(*)::INT FROM (DESCRIBE green_tripdata_2023_01))
FROM green_tripdata_2023_01
