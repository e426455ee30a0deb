WITH types AS (
    SELECT month, column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS dtype
    FROM (SELECT 1 AS month, * FROM (DESCRIBE yellow_tripdata_2023_01)
          UNION ALL SELECT 2, * FROM (DESCRIBE yellow_tripdata_2023_02)
          UNION ALL SELECT 3, * FROM (DESCRIBE yellow_tripdata_2023_03))
)
SELECT column_name,
       max(dtype) FILTER (month = 1) AS dtype_2023_01,
       max(dtype) FILTER (month = 2) AS dtype_2023_02,
       max(dtype) FILTER (month = 3) AS dtype_2023_03,
       count(*) < 3 OR count(DISTINCT dtype) > 1 AS differs
FROM types
GROUP BY column_name
