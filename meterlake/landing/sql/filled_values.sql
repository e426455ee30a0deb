WITH filled AS (
    SELECT 'yellow_tripdata_2023_01' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM yellow_tripdata_2023_01) ON COLUMNS(*))
    UNION ALL
    SELECT 'yellow_tripdata_2023_02', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM yellow_tripdata_2023_02) ON COLUMNS(*))
    UNION ALL
    SELECT 'yellow_tripdata_2023_03', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM yellow_tripdata_2023_03) ON COLUMNS(*))
    UNION ALL
    SELECT 'yellow_reissue_2023_02', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM yellow_reissue_2023_02) ON COLUMNS(*))
    UNION ALL
    SELECT 'green_tripdata_2023_01', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM green_tripdata_2023_01) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, count(*) AS non_null_count
FROM filled
WHERE name = 'store_and_fwd_flag' OR value NOT IN ('nan', '-nan')
GROUP BY table_name, name
