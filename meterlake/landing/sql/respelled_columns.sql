SELECT DISTINCT folder, file_path, name AS raw_name,
       first(name) OVER (PARTITION BY folder, lower(name) ORDER BY file_path, place) AS bronze_name
FROM selected JOIN entries USING (file_path)
QUALIFY raw_name <> bronze_name
