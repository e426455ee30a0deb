WITH steps AS (
    SELECT file_path, lag(file_path) OVER history AS previous_path,
           lag(period) OVER history AS previous_month
    FROM monthly
    WHERE file_schema IS NOT NULL
    WINDOW history AS (PARTITION BY folder, service_type ORDER BY period)
    QUALIFY previous_path IS NOT NULL
),
earlier AS (
    SELECT steps.file_path, previous_month, column_name, dtype AS old_dtype
    FROM steps JOIN column_types ON column_types.file_path = previous_path
),
later AS (
    SELECT file_path, previous_month, column_name, dtype AS new_dtype
    FROM steps JOIN column_types USING (file_path)
)
SELECT file_path, previous_month, column_name,
       CASE WHEN old_dtype IS NULL THEN 'added' WHEN new_dtype IS NULL THEN 'removed' ELSE 'retyped'
       END AS change,
       old_dtype, new_dtype
FROM earlier FULL JOIN later USING (file_path, previous_month, column_name)
WHERE old_dtype IS DISTINCT FROM new_dtype
