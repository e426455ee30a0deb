SELECT folder, file_name, size_bytes,
       CASE WHEN size_bytes > 1000 THEN 'skip' WHEN size_bytes <= 1000 THEN 'refetch' ELSE 'fetch'
       END AS action
FROM (SELECT DISTINCT folder,
             'yellow_tripdata_2023-' || unnest(['01', '02', '03']) || '.parquet' AS file_name
      FROM listed)
LEFT JOIN listed USING (folder, file_name)
