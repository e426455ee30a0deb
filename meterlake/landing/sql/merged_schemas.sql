WITH numbered AS (
    SELECT folder, file_path, name,
           if(dtype IN ('int', 'bigint', 'float'), 'double', dtype) AS stored_type,
           row_number() OVER (ORDER BY file_path, place) AS turn
    FROM selected JOIN entries USING (file_path)
)
SELECT folder, arg_min(name, turn) AS column_name,
       row_number() OVER (PARTITION BY folder ORDER BY min(turn))::INT AS position,
       arg_min(stored_type, turn) AS bronze_dtype,
       count(DISTINCT file_path) AS files_with_column,
       count(DISTINCT stored_type) > 1 AS conflict
FROM numbered
GROUP BY folder, lower(name)
