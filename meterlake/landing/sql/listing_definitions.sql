-- Common table expressions: the landing listing taken apart into files and schema entries.
listed AS (
    SELECT *, regexp_extract(file_path, '(?s)^.*/') AS folder,
           regexp_extract(file_path, '[^/]*$') AS file_name
    FROM landing_files
),
monthly AS (
    SELECT *, split_part(file_name, '_', 1) AS service_type,
           regexp_extract(file_name, '[0-9]{4}-[0-9]{2}') AS period
    FROM listed
    WHERE regexp_full_match(file_name, '[a-z]+_tripdata_[2-9][0-9]{3}-(0[1-9]|1[0-2])\.parquet')
),
selected AS (
    SELECT folder, file_path
    FROM listed
    WHERE file_name GLOB 'yellow_tripdata_2023-*.parquet' AND file_schema IS NOT NULL
),
entries AS (
    SELECT file_path, place, entry.name AS name, entry.dtype AS dtype
    FROM (SELECT file_path, unnest(file_schema) AS entry,
                 generate_subscripts(file_schema, 1) AS place
          FROM landing_files)
    WHERE entry.name IS NOT NULL AND entry.dtype IS NOT NULL
),
column_types AS (
    SELECT file_path, name AS column_name, arg_min(dtype, place) AS dtype
    FROM entries
    GROUP BY file_path, name
),
drifting AS (
    SELECT folder, column_name, files, count(*) AS files_with_column,
           count(DISTINCT dtype) + if(count(*) < files, 1, 0) AS dtype_count
    FROM (SELECT *, count(*) OVER (PARTITION BY folder) AS files FROM selected)
    JOIN column_types USING (file_path)
    GROUP BY folder, column_name, files
    HAVING dtype_count > 1
)
